from stockcover.sources.export import read_tsv, write_tsv


def test_quoted_export_tells_blank_text_from_null(spark, tmp_path):
    rows = [("a", "", "x"), ("b", None, "x"), ("c", 'with "quotes" and\ttab', "y")]
    df = spark.createDataFrame(rows, "k string, v string, part string")
    write_tsv(df, str(tmp_path / "out"), partition_by=["part"], quoted=True)
    assert sorted(map(tuple, read_tsv(spark, str(tmp_path / "out"), df.schema, quoted=True).collect())) == rows
    written = "".join(p.read_text() for p in sorted((tmp_path / "out").glob("*/*.csv")))
    assert 'a\t""\n' in written and "b\t\n" in written and "\\N" not in written
