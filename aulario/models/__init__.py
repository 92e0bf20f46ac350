"""Models for adoption prediction, share forecasting, subject classification and outlier scoring."""
