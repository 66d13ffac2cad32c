"""Tests for the corpus query CLI."""

from tests.llm.texts import stored
from windrow.llm import __main__ as command_line


def test_writes_query_output_to_new_directory(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(
        ["page_main_text", str(data_dir / "sf0.001"), f"{tmp_path}/pages.parquet"]
    )
    input_ids, output_ids = (
        stored(path, "pages", "page_id") for path in (data_dir / "sf0.001", tmp_path)
    )
    assert sorted(output_ids) == sorted(input_ids)
