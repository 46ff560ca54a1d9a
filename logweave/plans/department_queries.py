"""Queries over the JSON department reports table ``dept_docs``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import departments
from logweave.sources.tables import read_table


def rows(spark: SparkSession, folder: str) -> DataFrame:
    return departments.department_rows(read_table(spark, folder, "dept_docs"))


def json_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    return departments.json_schema_report(read_table(spark, folder, "dept_docs"))


def department_current(spark: SparkSession, folder: str) -> DataFrame:
    return departments.current_departments(read_table(spark, folder, "dept_docs"))


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    return departments.project_columns(rows(spark, folder), ("doc_id", "pos", "Name", "No_Of_Emp"))


def global_sum(spark: SparkSession, folder: str) -> DataFrame:
    return departments.global_aggregate(rows(spark, folder), {"No_Of_Emp": "sum"}, {"No_Of_Emp": "total_emp"})


def sql_over_view(spark: SparkSession, folder: str) -> DataFrame:
    return departments.sql_over_view(spark, rows(spark, folder))


def json_scan(spark: SparkSession, files_folder: str) -> DataFrame:
    """Department rows from a folder of JSON files, one document per file. The
    number of malformed files, which give no rows, is logged."""
    from logweave.sources.files import json_documents

    malformed = malformed_files(spark, files_folder).first()["n_malformed"]
    logging.getLogger(__name__).warning("%d malformed JSON files under %s", malformed, files_folder)
    return departments.department_rows(json_documents(spark, files_folder))


def malformed_files(spark: SparkSession, files_folder: str) -> DataFrame:
    """One row: the number of files under the folder that are not valid JSON."""
    from logweave.sources.files import json_documents

    return departments.malformed_documents(json_documents(spark, files_folder))


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB dialect) over the raw tables; the tests compare the
# queries above with it.

_DEPARTMENT_ROWS_CTE = """
docs AS (SELECT doc_id, CAST(body AS JSON) AS j FROM dept_docs WHERE body IS NOT NULL AND json_valid(body)),
elems AS (
  SELECT doc_id, CAST(p AS INTEGER) AS pos, json_extract(j, '$[' || p || ']') AS o
  FROM docs, range(CAST(CASE WHEN json_type(j) = 'ARRAY' THEN json_array_length(j) ELSE 0 END AS BIGINT)) AS t(p)
  UNION ALL
  SELECT doc_id, 0, j FROM docs WHERE json_type(j) = 'OBJECT'),
objs AS (SELECT * FROM elems WHERE json_type(o) = 'OBJECT'),
rows AS (
  SELECT doc_id, pos,
    CASE WHEN json_type(o, '$.Name') = 'VARCHAR' THEN json_extract_string(o, '$.Name') END AS Name,
    CASE WHEN json_type(o, '$.No_Of_Emp') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(o, '$.No_Of_Emp') AS BIGINT)
         WHEN json_type(o, '$.No_Of_Emp') = 'DOUBLE'
              AND CAST(json_extract(o, '$.No_Of_Emp') AS DOUBLE) = floor(CAST(json_extract(o, '$.No_Of_Emp') AS DOUBLE))
         THEN CAST(CAST(json_extract(o, '$.No_Of_Emp') AS DOUBLE) AS BIGINT) END AS No_Of_Emp,
    CASE WHEN json_type(o, '$.No_Of_Supervisors') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(o, '$.No_Of_Supervisors') AS BIGINT)
         WHEN json_type(o, '$.No_Of_Supervisors') = 'DOUBLE'
              AND CAST(json_extract(o, '$.No_Of_Supervisors') AS DOUBLE) = floor(CAST(json_extract(o, '$.No_Of_Supervisors') AS DOUBLE))
         THEN CAST(CAST(json_extract(o, '$.No_Of_Supervisors') AS DOUBLE) AS BIGINT) END AS No_Of_Supervisors
  FROM objs)"""
JSON_SCAN_SQL = "WITH" + _DEPARTMENT_ROWS_CTE + "\nSELECT doc_id, pos, Name, No_Of_Emp, No_Of_Supervisors FROM rows"
PROJECT_COLUMNS_SQL = "WITH" + _DEPARTMENT_ROWS_CTE + "\nSELECT doc_id, pos, Name, No_Of_Emp FROM rows"
GLOBAL_SUM_SQL = "WITH" + _DEPARTMENT_ROWS_CTE + "\nSELECT CAST(sum(No_Of_Emp) AS BIGINT) AS total_emp FROM rows"
SQL_OVER_VIEW_SQL = (
    "WITH" + _DEPARTMENT_ROWS_CTE
    + "\nSELECT Name, count(*) AS n_rows, CAST(sum(No_Of_Emp) AS BIGINT) AS total_emp, "
    "CAST(sum(No_Of_Supervisors) AS BIGINT) AS total_sup FROM rows GROUP BY Name"
)
DEPARTMENT_CURRENT_SQL = (
    "WITH" + _DEPARTMENT_ROWS_CTE + """,
reports AS (SELECT r.*, epoch_us(received_ts) AS us FROM rows r JOIN dept_docs USING (doc_id)
            WHERE Name IS NOT NULL AND No_Of_Emp IS NOT NULL)
SELECT Name, make_timestamp(us) AS received_ts, No_Of_Emp, No_Of_Supervisors,
       No_Of_Emp - lag(No_Of_Emp) OVER w AS emp_change, count(*) OVER (PARTITION BY Name) AS n_reports
FROM reports WINDOW w AS (PARTITION BY Name ORDER BY us, doc_id, pos)
QUALIFY row_number() OVER (PARTITION BY Name ORDER BY us DESC, doc_id DESC, pos DESC) = 1"""
)
