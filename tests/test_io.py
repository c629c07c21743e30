"""Sources and sinks: round trips through every format on small made-up tables."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.operators import relational as R
from kestrel.sinks import files as K
from kestrel.sinks.topics import encode_records
from kestrel.sources import files as S
from kestrel.sources.cassandra import read_cassandra
from kestrel.plans.products import products_csv_export

PEOPLE = "id BIGINT, name STRING, city STRING"


@pytest.fixture
def people(spark):
    # made-up people for the tests, with a null, an empty string, a comma and accents
    return spark.createDataFrame([(1, "Ana", "Riverton"), (2, "Bo, Jr.", None), (3, "", "Zürich"),
                                  (4, "Éva", "riverton ")], PEOPLE)


def bag(df):
    out = {}
    for r in df.collect():
        out[tuple(r)] = out.get(tuple(r), 0) + 1
    return out


def test_text_round_trip_and_line_separator(spark, tmp_path):
    lines = spark.createDataFrame([("a b",), ("",), ("  ",), ("ü",)], "value STRING")
    K.write_text(lines, str(tmp_path / "t"))
    assert bag(S.read_text(spark, str(tmp_path / "t"))) == bag(lines)
    with open(tmp_path / "sep.txt", "w") as f:
        f.write("x;y;z")
    assert [r.value for r in S.read_text(spark, str(tmp_path / "sep.txt"), line_sep=";").collect()] == ["x", "y", "z"]


def test_whole_files_keep_paths(spark, tmp_path):
    for i in range(3):
        (tmp_path / "docs").mkdir(exist_ok=True)
        (tmp_path / "docs" / f"d{i}.json").write_text('{\n "k": %d\n}\n' % i)
    files = S.read_whole_files(spark, str(tmp_path / "docs"))
    got = sorted((os.path.basename(r.file_path), r.content.count("\n")) for r in files.collect())
    assert got == [("d0.json", 3), ("d1.json", 3), ("d2.json", 3)]
    docs = S.read_json_documents(spark, str(tmp_path / "docs"), "k INT")
    assert sorted(r.k for r in docs.collect()) == [0, 1, 2]


def test_csv_header_choice_and_tsv_folders(spark, people, tmp_path):
    K.write_csv(people, str(tmp_path / "h"), header=True)
    back = S.read_csv(spark, str(tmp_path / "h"), header=True, schema=PEOPLE)
    # spaces survive; an empty string shares the default null token and reads back as null
    assert bag(back) == bag(people.replace("", None, ["name"]))
    strings = S.read_csv(spark, str(tmp_path / "h"), header=True)
    assert strings.schema.simpleString() == "struct<id:string,name:string,city:string>"
    for half, cond in (("p1", F.col("id") <= 2), ("p2", F.col("id") > 2)):
        people.where(cond).write.option("sep", "\t").csv(str(tmp_path / half))
    both = S.read_tsv_multi(spark, [str(tmp_path / "p1"), str(tmp_path / "p2")], PEOPLE)
    assert both.count() == 4


def test_quoted_fields(spark):
    # made-up records for the test
    df = spark.createDataFrame([('"a|b"|"say ""hi"""|x',), ('"only"',)], "line STRING")
    out = S.parse_quoted(df, "line", "f0 STRING, f1 STRING, f2 STRING").select("parsed.*").collect()
    assert [tuple(r) for r in out] == [("a|b", 'say "hi"', "x"), ("only", None, None)]


def test_json_lines_and_load_by_name(spark, people, tmp_path):
    people.write.json(str(tmp_path / "j"))
    inferred = S.read_json_lines(spark, str(tmp_path / "j"))
    assert set(inferred.columns) == {"id", "name", "city"}
    people.write.parquet(str(tmp_path / "p"))
    for fmt, path, opts in (("json", "j", {}), ("parquet", "p", {})):
        assert set(S.field_names(S.load(spark, fmt, str(tmp_path / path), **opts))) == {"id", "name", "city"}
    assert S.sql_on_file(spark, "parquet", str(tmp_path / "p"), ["count(*) AS n"]).first().n == 4


def test_csv_to_parquet_fails_on_existing_target(spark, people, tmp_path):
    K.write_csv(people, str(tmp_path / "c"), header=True)
    K.csv_to_parquet(spark, str(tmp_path / "c"), str(tmp_path / "out"), PEOPLE)
    with pytest.raises(AnalysisException):
        K.csv_to_parquet(spark, str(tmp_path / "c"), str(tmp_path / "out"), PEOPLE)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4


def test_overwrite_and_snapshot_file_count(spark, people, tmp_path):
    K.write_overwrite(people, str(tmp_path / "o"))
    K.write_overwrite(people.limit(1), str(tmp_path / "o"))
    assert spark.read.parquet(str(tmp_path / "o")).count() == 1
    when = dt.datetime(2026, 3, 7, 16, 5, 9, tzinfo=dt.timezone.utc)
    path = K.write_snapshot(spark.range(100).toDF("id"), str(tmp_path / "s"), when, files=3)
    assert path.endswith("07-03-2026-16-05-09")
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 3


def test_sequence_files_keep_null_keys(spark, tmp_path):
    df = spark.createDataFrame([("k1", "a"), (None, "b"), ("k1", "c")], "k STRING, v STRING")
    folders = K.write_sequence_file(df, str(tmp_path / "seq"), "k", "v")
    assert bag(S.read_sequence_file(spark, folders)) == bag(df)
    folders = K.write_sequence_file(df, str(tmp_path / "seq2"), None, "v")
    assert bag(S.read_sequence_file(spark, folders)) == {(None, "a"): 1, (None, "b"): 1, (None, "c"): 1}


def test_objects_and_hadoop_output(spark, people, tmp_path):
    K.write_objects(people, str(tmp_path / "obj"))
    assert bag(S.read_objects(spark, str(tmp_path / "obj"), PEOPLE)) == bag(people)
    kv = K.key_value_records(people.na.fill("", ["city"]).select(F.col("id").cast("string").alias("id"), "name"),
                             "id", "name")
    K.write_hadoop(kv, str(tmp_path / "kv"), "key", "value")
    lines = sorted(r.value for r in spark.read.text(str(tmp_path / "kv")).collect())
    assert lines == ["1\tAna1", "2\tBo, Jr.2", "3\t3", "4\tÉva4"]


def test_delimited_export_and_tuple_lines(spark, people, tmp_path):
    K.export_delimited(people, str(tmp_path / "e"))
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "e")).collect()) == [
        "1|Ana|Riverton", "2|Bo, Jr.|NULL", "3||Zürich", "4|Éva|riverton "]
    assert sorted(r.value for r in K.tuple_lines(people, ["id", "city"]).collect()) == [
        "(1,Riverton)", "(2,null)", "(3,Zürich)", "(4,riverton )"]


def test_catalog_append_creates_then_appends(spark, people, tmp_path):
    K.append_table(people, "people_log", location=str(tmp_path / "tbl"))
    K.append_table(people.limit(1), "people_log", location=str(tmp_path / "tbl"))
    assert spark.table("people_log").count() == 5
    spark.sql("DROP TABLE people_log")


def test_files_named_for_their_rows(spark, tmp_path):
    rows = [("in/a b.json", '{"v": 1}'), ("in/é=%.json", "two\nlines\n"), ("c", "")]
    root = f"file://{tmp_path}/named"
    K.write_named_files(spark.createDataFrame(rows, "file_path string, content string").repartition(2), root)
    assert S.read_whole_files(spark, root, recursive=True).count() == 3
    assert sorted(map(tuple, S.read_named_files(spark, root).collect())) == sorted(rows)


def test_many_named_files_share_few_folders(spark, tmp_path):
    rows = spark.range(2500).select(F.concat(F.lit("in/"), "id").alias("file_path"), F.col("id").cast("string").alias("content"))
    K.write_named_files(rows, f"file://{tmp_path}/named")
    assert len(list((tmp_path / "named").iterdir())) <= 3
    assert bag(S.read_named_files(spark, f"file://{tmp_path}/named")) == bag(rows)


def test_csv_keeps_empty_texts_and_nulls_apart(spark, tmp_path):
    odd = spark.createDataFrame([(1, 2, "", None, None, 'say "x", y'), (2, None, None, "", 1.5, " ")],
                                "product_id long, category_id int, name string, description string, price double, image string")
    odd.write.parquet(str(tmp_path / "products.parquet"))
    assert bag(products_csv_export(spark, str(tmp_path))) == bag(odd)


def test_cassandra_style_read_on_parquet(spark, people, tmp_path):
    people.write.parquet(str(tmp_path / "g"))
    out = read_cassandra(spark, "ks", "t", columns=["id", "name"], key_equals={"city": "Riverton"},
                         like=("name", "A%"), fmt="parquet", path=str(tmp_path / "g"))
    assert [tuple(r) for r in out.collect()] == [(1, "Ana")]


def test_topic_records_are_keyless(spark, people):
    out = encode_records(people.na.drop(), ["id", "name", "city"]).collect()
    assert sorted((r.key, r.value) for r in out) == [(None, "1|Ana|Riverton"), (None, "3||Zürich"),
                                                      (None, "4|Éva|riverton ")]


def test_small_aggregates_and_set_operations(spark):
    df = spark.createDataFrame([(1, "x", Decimal("1.50")), (1, "x", Decimal("1.50")), (2, None, None),
                                (3, "y", Decimal("2.00"))], "k INT, s STRING, v DECIMAL(18,2)")
    assert R.count_rows(df).first().n == 4 and R.count_rows(df, "s").first().n == 3
    assert R.total(df, "v").first().total == Decimal("5.00")
    assert R.min_max(df, "v").first() == (Decimal("1.50"), Decimal("2.00"))
    assert R.count_distinct(df, "s").first().n_distinct == 2
    assert bag(R.count_by(df, "s")) == {("x", 2): 1, (None, 1): 1, ("y", 1): 1}
    assert R.distinct_rows(df).count() == 3 and R.union_all(df, df).count() == 8
    assert bag(R.group_size_stats(df, "k")) == {(3, 1, 4 / 3, 2): 1}
    assert [r.ks for r in R.collect_by(df.withColumn("g", F.lit(1)), "g", "k", "ks").collect()] == [[1, 1, 2, 3]]
    assert R.preview(df, 2).count() == 2
    reused = R.cached(df)
    assert reused.count() == 4 and reused.is_cached
    reused.unpersist()


def test_from_rows_and_nested_fields(spark):
    df = S.from_rows(spark, [(1, ("Riverton", "06911"))], "id INT, address STRUCT<city: STRING, zip: STRING>")
    assert tuple(R.flatten_nested(df, {"city": "address.city", "zip": "address.zip"}, ["id"]).first()) == (
        1, "Riverton", "06911")


def test_delimited_reader_schema(spark, tmp_path):
    (tmp_path / "l.txt").write_text("1,a,\n2,b,x\n3\n")
    schema = StructType.fromDDL("id INT, s STRING, t STRING")
    out = S.read_delimited(spark, str(tmp_path / "l.txt"), schema)
    assert bag(out) == {(None, None, None, "1,a,"): 1, (2, "b", "x", None): 1, (None, None, None, "3"): 1}


def test_command_line_runs_a_named_job(tmp_path, sf_small):
    import subprocess
    import sys
    out = tmp_path / "wc"
    subprocess.run([sys.executable, "-m", "kestrel", "run", "word_count", "--tables", sf_small,
                    "--out", str(out), "--format", "json", "--master", "local[2]",
                    "--param", "min_count=50"], check=True, capture_output=True, timeout=600)
    assert any(p.name.endswith(".json") for p in out.iterdir())
    listed = subprocess.run([sys.executable, "-m", "kestrel", "list"], check=True, capture_output=True,
                            text=True, timeout=600).stdout
    assert "daily_revenue" in listed and "stream_sliding_count" in listed
