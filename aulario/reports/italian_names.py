"""Italian aliases for the tables and reports, for SQL that uses the open data's terminology."""

from pyspark.sql import SparkSession

from aulario.schemas import ADOPTION_HEADERS, ENROLMENT_HEADERS, REGISTRY_HEADERS

# Italian view name for each table and report.
VIEW_NAMES = {
    "schools": "SCUOLE",
    "adoptions": "LIBRITESTO",
    "enrolment": "STUDENTI",
    "listed_adoptions": "ADOZIONIAAIRC",
    "listed_adoptions_with_parent": "ADOZIONIAAIRC_CON_ISTITUTO",
    "primary_adoptions": "ADOZIONIPRIMARIE",
    "classes_per_school": "CLASSIPERSCUOLA",
    "enrolment_summary": "DATIRIASSUNTIVI",
    "registry_coverage": "RAPPORTODATIMANCANTI",
}

# Italian column names: the source file headers, followed by names for the derived columns.
COLUMN_NAMES = {
    **REGISTRY_HEADERS,
    **ADOPTION_HEADERS,
    **ENROLMENT_HEADERS,
    "kind": "TIPO",
    "quality_flag": "DATODUBBIO",
    "opt_out": "STUDENTINONAVV",
    "classes": "CLASSI",
    "class_count": "NUMEROCLASSI",
    "match_label": "RIF",
    "row_count": "RIGHE",
}


def register_italian_views(spark: SparkSession) -> None:
    """Create an Italian-named view for each table and report in the current database.

    Lineage columns are omitted. Institute columns that collide with a school column get the
    suffix ``_ISTITUTO``.
    """
    for view, italian_view in VIEW_NAMES.items():
        if not spark.catalog.tableExists(view):
            continue
        source_cols = {}
        for column in spark.table(view).columns:
            if alias := COLUMN_NAMES.get(column.removeprefix("institute_")):
                source_cols[f"{alias}_ISTITUTO" if alias in source_cols else alias] = (
                    column
                )
        select_list = ", ".join(
            f"{column} AS {alias}" for alias, column in source_cols.items()
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {italian_view} AS SELECT {select_list} FROM {view}"
        )
