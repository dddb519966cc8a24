"""End-to-end CLI tests using synthetic archives and a minimal public suffix list."""

from crawlframe.__main__ import main
from crawlframe.sources.datasets import read_table
from crawlframe.sources.tables import read_suffix_list
from tests.support.archive_files import archive, page_record
from tests.support.compare import rows

SUFFIX_LIST = """// ===BEGIN ICANN DOMAINS===
com

// a remark
*.ck and more
// ===BEGIN PRIVATE DOMAINS===
pages.com
"""


def test_build_and_search_end_to_end(spark, tmp_path, capsys):
    (tmp_path / "suffixes.dat").write_text(SUFFIX_LIST)
    referrers = [
        page_record(f"http://fan{i}.com/", "fan", "http://popular.com/")
        for i in range(3)
    ]
    for collection in ("fruit", "dark"):
        (tmp_path / "incoming" / collection).mkdir(parents=True)
        pages = [
            page_record(f"http://{site}.com/", "apples")
            for site in ("obscure", "popular")
        ]
        (tmp_path / "incoming" / collection / "one.warc.gz").write_bytes(
            archive(*pages, *referrers)
        )
    (tmp_path / "incoming" / "dark" / "noindex").touch()

    build_args = [
        "build",
        "--suffix-list",
        str(tmp_path / "suffixes.dat"),
        "--shards",
        "2",
        str(tmp_path),
    ]
    assert main([*build_args, "misspelled"]) == 1
    assert main(build_args) == 0
    assert main(["search", str(tmp_path), "dark", "apples"]) == 1
    assert main(["search", str(tmp_path), "fruit", "Apples?"]) == 0
    result_urls = [line.split("\t")[1] for line in capsys.readouterr().out.splitlines()]
    assert result_urls == ["http://popular.com/", "http://obscure.com/"]


def test_query_command_writes_result_table(spark, odd_dir, tmp_path):
    assert main(["query", "pending_archives", odd_dir, str(tmp_path)]) == 0
    assert rows(read_table(spark, str(tmp_path))) == [
        ("main", "stopped.warc.gz", 1 << 33)
    ]


def test_read_suffix_list_parses_icann_and_private_sections(spark, tmp_path):
    (tmp_path / "suffixes.dat").write_text(SUFFIX_LIST)
    suffix_rules = read_suffix_list(spark, str(tmp_path / "suffixes.dat"))
    assert rows(suffix_rules) == [
        ("*.ck", "icann"),
        ("com", "icann"),
        ("pages.com", "private"),
    ]
