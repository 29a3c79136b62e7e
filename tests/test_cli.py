import pytest

from shelfmark import cli
from tests import shop
from tests.comparison import assert_same_rows


def run_cli(spark, *args) -> None:
    cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))


def test_recommend_content_returns_requested_number_of_results(spark, tmp_path, capsys):
    data_dir = shop.write(
        tmp_path / "in", books=shop.make_books("red fox", "blue owl", "red hen")
    )
    options = [
        "--title",
        "title 0",
        "--literal",
        "--n",
        1,
        "--save",
        tmp_path / "result",
    ]
    run_cli(spark, "recommend_content", "--data-dir", data_dir, *options)
    assert "Title 2" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "result")).count() == 1


def test_clean_feed_files_reads_csv_dir_and_writes_to_out_dir(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    for feed, rating in (("base", 4), ("detail", 5)):
        (tmp_path / "in" / f"{feed}.csv").write_text(
            f"Book Name,Author,Rating\nT,A,{rating}\n"
        )
    run_cli(
        spark,
        "clean_feed_files",
        "--csv-dir",
        tmp_path / "in",
        "--out-dir",
        tmp_path / "out",
        "--show",
        0,
    )
    (output_file,) = (tmp_path / "out" / "books").glob("*/*.csv")
    assert f"books: {output_file.parent}" in capsys.readouterr().out
    assert output_file.read_text().splitlines()[1] == "0,T,A,,,,,No description,,,4.5"


def test_dashboard_accepts_filter_options_and_plain_catalog_csv(spark, tmp_path):
    header = "Book Name,Author,Number of Reviews_x,Price_x,Number of Reviews_y,Price_y,Description,Listening Time"
    books = [
        ("B", "Crime", 3.5),
        ("C", "Crime", 2),
        ("D", "Poetry", 5),
        ("A", "Crime", 4),
    ]
    records = "".join(
        f'{title},X,12.0,,,,text,,"{genre},#1",{rating}\r\n'
        for title, genre, rating in books
    )
    (tmp_path / "shop.csv").write_text(f"{header},Ranks and Genre,Rating\r\n{records}")
    options = ["--genre", "Crime", "--min-rating", 3, "--save", tmp_path / "titles"]
    run_cli(spark, "title_options", "--data-dir", tmp_path / "shop.csv", *options)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "titles")), [(0, 1, "B", 0), (0, 2, "A", 3)]
    )


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for job in cli.discover_jobs():
        with pytest.raises(SystemExit):
            parser.parse_args([job, "--help"])
        assert "--data-dir" in capsys.readouterr().out
