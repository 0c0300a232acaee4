"""SQL functions for ad hoc queries over the audit tables.

``line_verdict`` takes the six raw texts of a line and its rank, and returns the lenient
per-row verdict as ``STRUCT<status STRING, error_description STRING>``: only the key and
the date format are checked, and a row ranked after the first fails. ``.*`` expands it
into its two fields. It is a stored function of the warehouse's namespace, so every
session has it. ``vote_row_verdict(id, creation_date, rn)`` is a short form for the
session at hand. Both are SQL (no Python), so they run inside generated code.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyforge.operators.audit import LENIENT_DATE_PATTERN, LENIENT_ID_PATTERN


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_sql_functions(spark: SparkSession, database: str | None = None) -> None:
    """The short form, and the stored function if a ``database`` is to have it."""
    id_ok = (f"(id IS NULL OR (id RLIKE {_sql_literal(LENIENT_ID_PATTERN)} "
             "AND try_cast(trim(id) AS BIGINT) IS NOT NULL))")
    date_ok = (f"(creation_date IS NULL OR creation_date = '' OR "
               f"(creation_date RLIKE {_sql_literal(LENIENT_DATE_PATTERN)} AND "
               "try_cast(replace(creation_date, 'T', ' ') AS TIMESTAMP_NTZ) IS NOT NULL))")
    errors = (f"concat_ws('; ', CASE WHEN NOT {id_ok} THEN 'Invalid Id' END, "
              f"CASE WHEN NOT {date_ok} THEN 'Invalid CreationDate' END, "
              "CASE WHEN rn > 1 THEN 'Duplicate record' END)")
    failed = f"(NOT {id_ok} OR NOT {date_ok} OR coalesce(rn > 1, false))"
    verdict = f"""
        RETURNS STRUCT<status: STRING, error_description: STRING>
        RETURN named_struct(
            'status', CASE WHEN {failed} THEN 'FAILED' ELSE 'READYTOLOAD' END,
            'error_description', CASE WHEN {failed} THEN {errors} END)"""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION vote_row_verdict("
              f"id STRING, creation_date STRING, rn BIGINT) {verdict}")
    if database:
        spark.sql(f"CREATE OR REPLACE FUNCTION `{database}`.line_verdict(id STRING, post_id STRING, "
                  "vote_type_id STRING, creation_date STRING, user_id STRING, bounty_amount STRING, "
                  f"rn BIGINT) {verdict}")
