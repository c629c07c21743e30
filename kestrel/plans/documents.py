"""Person documents: one multi-line JSON document per file, parsed to flat rows.

A document is good when it is one valid JSON object with only the known keys
(``first``, ``last``, ``address``; the address only ``line1``, ``line2``,
``city``, ``state``, ``zip``).  With ``strict=False`` unknown keys are ignored.
Bad documents go, with their path, to a quarantine folder and are counted once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.parsing import json_object_with_keys
from kestrel.plans.common import read_table
from kestrel.session import scratch_dir
from kestrel.sinks.files import write_overwrite
from kestrel.sources.files import read_whole_files

PERSON_KEYS = ("first", "last", "address")
ADDRESS_KEYS = ("line1", "line2", "city", "state", "zip")
PERSON_SCHEMA = ("first STRING, last STRING, address STRUCT<line1: STRING, line2: STRING, "
                 "city: STRING, state: STRING, zip: STRING>, _corrupt_record STRING")


def document_checks(text: Column, strict: bool = True) -> tuple[Column, Column]:
    """``(parsed, good)``: the parsed struct and whether the document is good."""
    parsed, good = json_object_with_keys(text, PERSON_SCHEMA, PERSON_KEYS if strict else None)
    if strict:
        address = F.get_json_object(text, "$.address")
        keys = F.coalesce(F.json_object_keys(address), F.array().cast("array<string>"))
        good = good & (F.size(F.array_except(keys, F.array(*[F.lit(k) for k in ADDRESS_KEYS]))) == 0)
    return parsed, good


def flatten_person(df: DataFrame, parsed: str = "doc") -> DataFrame:
    a = f"{parsed}.address"
    return df.select("file_path", F.col(f"{parsed}.first").alias("first"),
                     F.col(f"{parsed}.last").alias("last"),
                     *[F.col(f"{a}.{k}").alias(k) for k in ADDRESS_KEYS])


def parse_documents(docs: DataFrame, strict: bool = True, text: str = "content") -> DataFrame:
    """Adds ``doc`` (parsed struct) and ``good`` to ``(file_path, text)`` rows."""
    parsed, good = document_checks(F.col(text), strict)
    return docs.withColumn("doc", parsed).withColumn("good", good)


@dataclass
class ParsedDocuments:
    rows: DataFrame
    bad_count: int
    quarantine: str


def relative_paths(files: DataFrame, root: str) -> DataFrame:
    """Make ``file_path`` relative to the folder ``root`` that was read."""
    local = root[len("file:"):] if root.startswith("file:") else root
    pattern = "^.*?\\Q" + local.rstrip("/") + "/\\E"
    return files.withColumn("file_path", F.regexp_replace("file_path", pattern, ""))


def parse_person_files(spark: SparkSession, root: str, quarantine: str,
                       strict: bool = True) -> ParsedDocuments:
    """Read every file under ``root`` whole and parse it (see :func:`parse_person_contents`)."""
    return parse_person_contents(relative_paths(read_whole_files(spark, root, recursive=True), root), quarantine, strict)


def parse_person_contents(files: DataFrame, quarantine: str, strict: bool = True) -> ParsedDocuments:
    """Parse ``(file_path, content)`` rows; quarantine and count the bad ones, return the good.

    Each document is read and parsed once, into a table of the shared working folder that
    keeps the text of bad documents only; good and bad rows are taken from there.
    """
    spark = files.sparkSession
    observed, parsed = Observation("bad_documents"), scratch_dir(spark, "person_documents")
    docs = parse_documents(files, strict)
    (docs.select("file_path", F.when(F.col("good"), F.col("doc")).alias("doc"), "good", F.when(~F.col("good"), F.col("content")).alias("content"))
     .observe(observed, F.count_if(~F.col("good")).alias("n"))
     .write.partitionBy("good").parquet(parsed))
    table = spark.read.schema(f"file_path STRING, doc STRUCT<{PERSON_SCHEMA}>, content STRING, good BOOLEAN").parquet(parsed)
    table.where(~F.col("good")).select("file_path", "content").write.mode("errorifexists").json(quarantine)
    return ParsedDocuments(flatten_person(table.where(F.col("good"))), int(observed.get["n"] or 0), quarantine)


def persons_in_city(documents: DataFrame, city: str = "Riverton") -> DataFrame:
    """Good documents whose address city equals ``city`` exactly."""
    return (documents.where(F.col("city") == F.lit(city))
            .select("file_path", "first", "last", "city", "zip"))


PERSON_COLUMNS = ["first", "last", *ADDRESS_KEYS]


def write_address_list(people: DataFrame, path: str) -> None:
    """Write people as one CSV file without a header, in place of what an earlier run left at ``path``.

    Null is an empty field and an empty text is ``""``.  One file means one writing task;
    it streams its rows, and what comes before it stays parallel behind the shuffle.
    """
    def field(name: str):
        text = F.col(name)
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when((text == "") | text.rlike(r'[,"\r\n]'), quoted).otherwise(text), F.lit(""))

    lines = people.select(F.concat_ws(",", *[field(c) for c in PERSON_COLUMNS]).alias("line"))
    write_overwrite(lines.repartition(1), path, "text")


def read_address_list(spark: SparkSession, path: str) -> DataFrame:
    """The records of an address list as text columns, with nulls and empty texts kept apart."""
    return spark.read.schema(", ".join(f"{c} STRING" for c in PERSON_COLUMNS)).options(
        multiLine=True, lineSep="\n", escape='"', emptyValue="", nullValue="\u0000",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def person_address_csv_export(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The people in the person documents as one CSV address list for other systems, read back."""
    target = target or scratch_dir(spark, "address_list")
    docs = read_table(spark, base_dir, "person_docs").withColumnRenamed("body", "content")
    write_address_list(parse_person_contents(docs, scratch_dir(spark, "person_quarantine")).rows, target)
    return read_address_list(spark, target)


GOOD_DOCUMENTS_SQL = """
SELECT file_path, body->>'$.first' AS first, body->>'$.last' AS last,
       body->>'$.address.line1' AS line1, body->>'$.address.line2' AS line2,
       body->>'$.address.city' AS city, body->>'$.address.state' AS state,
       body->>'$.address.zip' AS zip
FROM person_docs
WHERE json_valid(body) AND json_type(body) = 'OBJECT'
  AND list_has_all(['first', 'last', 'address'], json_keys(body))
  AND (json_type(body, '$.address') IS DISTINCT FROM 'OBJECT'
       OR list_has_all(['line1', 'line2', 'city', 'state', 'zip'], json_keys(body, '$.address')))
"""

PERSONS_IN_CITY_SQL = f"""
SELECT file_path, first, last, city, zip FROM ({GOOD_DOCUMENTS_SQL}) WHERE city = 'Riverton'
"""

PERSON_ADDRESS_CSV_EXPORT_SQL = f"SELECT first, last, line1, line2, city, state, zip FROM ({GOOD_DOCUMENTS_SQL})"
