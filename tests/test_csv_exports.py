"""CSV exports with malformed rows. All rows are made up for the tests."""

from orderstar.sources.exports import load_exports


def test_malformed_rows_are_set_aside_whole(spark, tmp_path):
    folder = tmp_path / "people.csv"
    folder.mkdir()
    head = "ID,Full Name,Note\n"
    (folder / "1.csv").write_text(head + '1," Ann, ""A"" ",\n2,"",  x \n 3,"two\nlines, ""q"""\n4,a,b,x\n,,""\n')
    (folder / "2.csv").write_text(head + '5,"a\r\nb",c\n6,"x, y",z,"more, fields",\n')
    (tmp_path / "empty.csv").write_text(head)
    for _ in range(2):  # loading again adds nothing
        bad, report = load_exports(spark, {"people": str(folder), "nobody": str(tmp_path / "empty.csv")}, str(tmp_path / "raw"))
        loaded = spark.read.parquet(str(tmp_path / "raw" / "people"))
        assert loaded.columns == ["ID", "Full Name", "Note"]
        assert sorted(map(tuple, loaded.collect()), key=str) == sorted(
            [("1", ' Ann, "A" ', None), ("2", "", "  x "), (None, None, ""), ("5", "a\r\nb", "c")], key=str)
        assert sorted(map(tuple, bad.collect())) == [
            ("people", " 3", 3, 2, ' 3,"two\nlines, ""q"""'), ("people", "4", 3, 4, "4,a,b,x"), ("people", "6", 3, 5, '6,"x, y",z,"more, fields",')]
        assert sorted(map(tuple, report.collect())) == [("nobody", 0, 0), ("people", 4, 3)]
