"""Enrolment analysis: religious instruction (IRC) attendance, opt-outs and anomaly detection."""
