"""Test that Python worker memory does not grow with input size, using synthetic pages."""

import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq

from tests.odd_tables import make_stat_row
from tickerloom.functions import stats_panel
from tickerloom.sources.files import find_first_file_missing_columns


def test_peak_python_memory_does_not_scale_with_batch_size():
    def measure_peak_bytes(n_pages: int) -> int:
        values = [str(i) for i in range(n_pages)]
        pages = pa.array(
            [f'<p class="stats">{make_stat_row("P/E", value)}' for value in values]
            + [None]
        )
        tracemalloc.start()
        try:
            batches = list(stats_panel.parse_panels_in_batches(pages, "stats"))
            peak_bytes = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        expected = [[{"label": "P/E", "value": value}] for value in values]
        assert pa.chunked_array(batches).to_pylist() == [*expected, None]
        return peak_bytes

    baseline_bytes = measure_peak_bytes(500)
    assert measure_peak_bytes(5_000) < 2 * baseline_bytes


def test_parquet_footers_are_read_by_udf_workers(spark, tmp_path, executed_plans):
    files = [tmp_path / f"{i:02}.parquet" for i in range(40)]
    for i, file in enumerate(files):
        pq.write_table(pa.table({"renamed" if i in (17, 31) else "html": [""]}), file)
    file, missing_columns = find_first_file_missing_columns(
        spark, [file.as_uri() for file in files], ["html"]
    )
    assert (file.uri, missing_columns) == (files[17].as_uri(), ["html"])
    assert any("ArrowEvalPython" in plan for plan in executed_plans)
