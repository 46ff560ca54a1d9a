"""JSON department reports: rows, schema report, projections and SQL.

Documents are parsed once into Spark's VARIANT type, which keeps every member
with its JSON kind, so drifting shapes (missing, extra, quoted or fractional
members) are handled with built-in expressions and no per-document Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.session import stored

_INTEGRAL_KINDS = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\(.*\)|DOUBLE|FLOAT)$"


_END = "end of document"


def parsed_document(body: Column) -> Column:
    """The document as VARIANT, null unless it is exactly one JSON value. The parser
    stops after the first value, so the text is parsed as an array that has the
    document and a marker: any text after the document breaks that array."""
    array = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END}"]')))
    marker = F.try_variant_get(array, "$[1]", "string")
    return F.when(marker == _END, F.try_variant_get(array, "$[0]", "variant"))


def accept_repeated_members(spark: SparkSession) -> None:
    """An object that names a member twice is valid JSON, and its last value counts. The
    parser refuses such documents unless the session allows them; the setting is read
    when a query runs, so it stays."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_objects(docs: DataFrame, body: str = "body", ids: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per JSON object: a top-level array gives its object elements (pos
    is the array index), a lone object gives pos 0. Null and malformed documents
    give no rows. Of a repeated member the last value counts. Columns: ``ids``, pos,
    obj (VARIANT)."""
    accept_repeated_members(docs.sparkSession)
    v = parsed_document(F.col(body))
    kind = F.schema_of_variant(F.col("_v"))
    elements = (
        F.when(kind.startswith("ARRAY"), F.try_variant_get(F.col("_v"), "$", "array<variant>"))
        .when(kind.startswith("OBJECT"), F.array(F.col("_v")))
    )
    return (
        docs.select(*ids, v.alias("_v"))
        .where(F.col("_v").isNotNull())
        .select(*ids, F.posexplode(elements).alias("pos", "obj"))
        .where(F.schema_of_variant(F.col("obj")).startswith("OBJECT"))
        .select(*ids, F.col("pos").cast("int").alias("pos"), "obj")
    )


def member_string(obj: Column, name: str) -> Column:
    """The member's value when it is a JSON string, else null."""
    m = F.variant_get(obj, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(m) == "STRING", F.try_variant_get(m, "$", "string"))


def member_whole_number(obj: Column, name: str) -> Column:
    """The member's value when it is a JSON number with no fractional part (12 or
    12.0), else null (missing, null, quoted or fractional)."""
    m = F.variant_get(obj, f"$.{name}", "variant")
    as_double = F.try_variant_get(m, "$", "double")
    ok = F.schema_of_variant(m).rlike(_INTEGRAL_KINDS) & (as_double == F.floor(as_double))
    return F.when(ok, F.try_variant_get(m, "$", "bigint"))


def department_rows(docs: DataFrame, body: str = "body", ids: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """doc_id, pos, Name, No_Of_Emp, No_Of_Supervisors for every department object."""
    objs = json_objects(docs, body, ids)
    o = F.col("obj")
    return objs.select(
        *ids,
        "pos",
        member_string(o, "Name").alias("Name"),
        member_whole_number(o, "No_Of_Emp").alias("No_Of_Emp"),
        member_whole_number(o, "No_Of_Supervisors").alias("No_Of_Supervisors"),
    )


def current_departments(docs: DataFrame) -> DataFrame:
    """One row per department: Name, received_ts, No_Of_Emp and No_Of_Supervisors of its
    newest report, emp_change since the report before (null for a single one) and
    n_reports. Rows without a name or a head count are no reports.

    Each task passes on its two newest reports of a department and their number, so a
    department with very many reports costs a few rows."""
    reports = department_rows(docs, ids=("doc_id", "received_ts")).where("Name IS NOT NULL AND No_Of_Emp IS NOT NULL")
    reports = stored(reports, "department-reports")
    order = Window.partitionBy("Name").orderBy(F.desc("received_ts"), F.desc("doc_id"), F.desc("pos"))
    newest = reports.withColumn("place", F.row_number().over(order)).where("place <= 2")
    of = lambda column, place: F.max(F.when(F.col("place") == place, F.col(column)))
    now = newest.groupBy("Name").agg(
        of("received_ts", 1).alias("received_ts"),
        of("No_Of_Emp", 1).alias("No_Of_Emp"),
        of("No_Of_Supervisors", 1).alias("No_Of_Supervisors"),
        (of("No_Of_Emp", 1) - of("No_Of_Emp", 2)).alias("emp_change"),
    )
    return now.join(reports.groupBy("Name").agg(F.count("*").alias("n_reports")), "Name")


def malformed_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """One row, n_malformed: non-null documents that are not valid JSON."""
    accept_repeated_members(docs.sparkSession)
    bad = F.col(body).isNotNull() & parsed_document(F.col(body)).isNull()
    return docs.agg(F.count_if(bad).alias("n_malformed"))


# Spark's variant type names mapped to SQL type names, in the order applied.
_TYPE_RENAMES = (
    (r"\bOBJECT<", "struct<"),
    (r"\bARRAY<", "array<"),
    (r"\bDECIMAL\(\d+,\d+\)(?!:)", "double"),
    (r"\b(?:DOUBLE|FLOAT)\b(?!:)", "double"),
    (r"\b(?:BIGINT|INT|SMALLINT|TINYINT)\b(?!:)", "bigint"),
    (r"\bBOOLEAN\b(?!:)", "boolean"),
    (r"\b(?:STRING|VOID|VARIANT)\b(?!:)", "string"),
    (r": ", ":"),
    (r", ", ","),
)


def sql_type_name(variant_type: Column) -> Column:
    """Turn a variant schema such as ``OBJECT<a: BIGINT, b: VOID>`` into the SQL
    form ``struct<a:bigint,b:string>``: integers are bigint, other numbers
    double, nulls and conflicting kinds string."""

    def renamed(part: Column) -> Column:
        out = part
        for pattern, repl in _TYPE_RENAMES:
            out = F.regexp_replace(out, pattern, repl)
        return F.when(part.startswith("`"), part).otherwise(out)  # names in quotes stay

    parts = F.regexp_extract_all(variant_type, F.lit("`[^`]*`|[^`]+"), 0)
    return F.array_join(F.transform(parts, renamed), "")


def with_short_integers(json: Column) -> Column:
    """JSON text with whole numbers of 19 digits and more cut to one digit. They are too
    long for the parser to keep apart from numbers with a decimal point."""
    long = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(?<![\d.])([0-9])[0-9]{18,}(?![0-9.eE])'
    return F.when(json.rlike("[0-9]{19}"), F.regexp_replace(json, long, "$1$2")).otherwise(json)


def json_schema_report(docs: DataFrame, body: str = "body") -> DataFrame:
    """field and type for every distinct top-level member over all objects.

    Each object is split into its members and the member types are merged per
    field by ``schema_of_variant_agg``, a mergeable aggregate, so the report is
    built in parallel with one small row per field and task before the shuffle."""
    objs = json_objects(docs.withColumn(body, with_short_integers(F.col(body))), body)
    members = objs.select(
        F.explode(F.try_variant_get(F.col("obj"), "$", "map<string,variant>")).alias("field", "value")
    )
    merged = members.groupBy("field").agg(F.expr("schema_of_variant_agg(value)").alias("_t"))
    return merged.select("field", sql_type_name(F.col("_t")).alias("type"))


def project_columns(rows: DataFrame, columns: tuple[str, ...] = ("doc_id", "pos", "Name", "No_Of_Emp")) -> DataFrame:
    return rows.select(*columns)


def global_aggregate(rows: DataFrame, spec: dict[str, str], names: dict[str, str] | None = None) -> DataFrame:
    """Aggregate a whole table from a column-to-function map such as
    {"No_Of_Emp": "sum"}; nulls are ignored."""
    names = names or {}
    return rows.agg(
        *[
            F.expr(f"{fn}(`{c}`)").alias(names.get(c, f"{fn}({c})"))
            for c, fn in spec.items()
        ]
    )


# Reports, employees and supervisors per department name (null names form one group).
DEPARTMENTS_BY_NAME_SQL = """
SELECT Name,
       count(*) AS n_rows,
       sum(No_Of_Emp) AS total_emp,
       sum(No_Of_Supervisors) AS total_sup
FROM {view}
GROUP BY Name
"""


def sql_over_view(spark: SparkSession, rows: DataFrame, view: str = "departments", query: str = DEPARTMENTS_BY_NAME_SQL) -> DataFrame:
    """Register the rows under a view name and answer one SQL query over it."""
    rows.createOrReplaceTempView(view)
    return spark.sql(query.format(view=view))
