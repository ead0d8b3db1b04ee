import csv
import io
import os
import random
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from tests.odd_tables import STOCKS
from tests.support import (
    INF,
    assert_same_rows,
    parse_date,
    make_failing_df,
    frame,
    parse_timestamp,
    collect_rows,
    session_settings,
    staged,
)
from tickerloom import schemas
from tickerloom.sources import database, scratch
from tickerloom.sources.files import Location
from tickerloom.sources.inputs import MarketData
from tickerloom.sources.store import BY_MONTH, BY_YEAR, TableStore
from tickerloom.sources.ticker_folders import (
    read_ticker_partitions,
    write_ticker_partitions,
)
from tickerloom.sources.watchlist_file import read_watchlist

JANUARY = parse_date("2016-01-01")
FEBRUARY = parse_date("2016-02-01")
MARCH = parse_date("2016-03-01")
RUN_TS = parse_timestamp("2024-03-05 17:08:09")
# Synthetic strings covering CSV serialization edge cases.
EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    " padded ",
    'a,"b"',
    '"',
    "\\",
    '\\"',
    "#",
    "a\nb",
    "a\r\nb",
    "\r",
    "株",
)


def create_dated_df(spark, *rows):
    return frame(spark, rows, "date date, n int")


class TestInputColumns:
    @staticmethod
    def deliver(spark, folder: Path, files: dict[str, dict[str, list]]) -> MarketData:
        (folder / "watchlist.parquet").mkdir(parents=True)
        for name, columns in files.items():
            path = folder / "watchlist.parquet" / name
            path.parent.mkdir(exist_ok=True)
            pq.write_table(pa.table(columns), path)
        return MarketData(spark, str(folder))

    @pytest.mark.parametrize("renamed", ["0301.parquet", "0303.parquet"])
    def test_validates_schema_of_oldest_and_newest_files(
        self, spark, tmp_path, renamed
    ):
        files = {
            f"030{n}.parquet": {"pos": [n], "stock_symbol": ["A"]} for n in (1, 2, 3)
        }
        data = self.deliver(
            spark, tmp_path, files | {renamed: {"pos": [0], "ticker": ["B"]}}
        )
        with pytest.raises(ValueError, match=f"stock_symbol.*{renamed}"):
            data.read(schemas.WATCHLIST)

    @pytest.mark.parametrize("n_files", [4, 100])
    def test_reports_first_invalid_intermediate_file(self, spark, tmp_path, n_files):
        files = {
            f"{n:03}.parquet": {"pos": [n], "stock_symbol": ["A"]}
            for n in range(n_files)
        }
        invalid_files = {
            "001.parquet": {"pos": [1], "ticker": ["B"]},
            "002.parquet": {"pos": [2]},
        }
        with pytest.raises(ValueError, match="stock_symbol.*001.parquet"):
            self.deliver(spark, tmp_path, files | invalid_files).read(schemas.WATCHLIST)

    def test_many_valid_files_are_checked_only_on_executors(
        self, spark, tmp_path, monkeypatch
    ):
        files = {f"pos={n}/part.parquet": {"Stock_Symbol": ["A"]} for n in range(40)}
        monkeypatch.delattr(Location, "parquet_columns")
        assert (
            self.deliver(spark, tmp_path / "a b%20+株", files).watchlist.count() == 40
        )

    def test_validates_all_files_on_hadoop_only_filesystem(self, spark, tmp_path):
        files = {
            f"{n:03}.parquet": {"pos": [n], "stock_symbol": ["A"]} for n in range(40)
        }
        self.deliver(spark, tmp_path, files | {"020.parquet": {"pos": [20]}})
        mount_conf = {"fs.viewfs.mounttable.deliveries.link./in": tmp_path.as_uri()}
        with session_settings(spark, mount_conf), pytest.raises(
            ValueError, match="020.parquet"
        ):
            MarketData(spark, "viewfs://deliveries/in").read(schemas.WATCHLIST)

    def test_accepts_partition_columns_and_case_insensitive_names(
        self, spark, tmp_path
    ):
        files = {"pos=7/part.parquet": {"Stock_Symbol": ["A"]}}
        assert collect_rows(
            self.deliver(spark, tmp_path / "a b%20+株", files).watchlist
        ) == [(7, "A")]

    def test_empty_directory_raises(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError):
            self.deliver(spark, tmp_path, {}).read(schemas.WATCHLIST)


class TestStore:
    def test_previous_versions_remain_readable(self, spark, store):
        table = store.table("numbers")
        table.replace(spark.range(1))
        for _ in range(5):
            table.replace(table.read().select((F.col("id") + 1).alias("id")))
        assert collect_rows(table.read()) == [(5,)]
        assert collect_rows(table.read(version=2)) == [(1,)]
        assert len(table.superseded_folders()) == 5

    def test_cleanup_deletes_only_superseded_folders_from_same_run(self, spark, store):
        store.table("days", BY_MONTH).replace(
            create_dated_df(spark, (JANUARY, 1), (FEBRUARY, 1))
        )
        next_run_store = TableStore(store.root)
        for n in (2, 3):
            next_run_store.table("days").replace_periods(
                create_dated_df(spark, (FEBRUARY, n)), [FEBRUARY]
            )
        assert len(next_run_store.superseded_folders()) == 2
        (remaining_path,) = next_run_store.free_superseded()
        assert collect_rows(spark.read.parquet(remaining_path)) == [(FEBRUARY, 1)]
        assert store.free_superseded() == store.superseded_folders() == []
        assert_same_rows(store.read("days"), [(JANUARY, 1), (FEBRUARY, 3)])

    def test_missing_table_raises(self, store):
        with pytest.raises(FileNotFoundError):
            store.read("absent")

    def test_failed_write_leaves_all_tables_unchanged(self, spark, store):
        store.replace_all({"a": spark.range(1), "b": spark.range(1)})
        with pytest.raises(Exception, match="planned failure"):
            store.replace_all(
                {"a": spark.range(5), "b": make_failing_df(spark.range(5))}
            )
        assert collect_rows(store.read("a")) == collect_rows(store.read("b")) == [(0,)]

    def test_reads_and_overwrites_only_requested_partitions(self, spark, store):
        table = store.table("days", BY_MONTH)
        table.replace(create_dated_df(spark, (JANUARY, 1), (FEBRUARY, 2), (MARCH, 3)))
        (january_file,) = table.read([JANUARY]).inputFiles()
        table.replace_periods(
            create_dated_df(spark, (parse_date("2016-02-29"), 4)), [FEBRUARY, MARCH]
        )
        table.append(create_dated_df(spark, (JANUARY, 5)))
        assert_same_rows(
            table.read(), [(JANUARY, 1), (JANUARY, 5), (parse_date("2016-02-29"), 4)]
        )
        assert january_file in table.read().inputFiles()
        assert collect_rows(table.read_since(FEBRUARY)) == [
            (parse_date("2016-02-29"), 4)
        ]
        assert table.read([MARCH]).isEmpty()

    def test_partitioning_scheme_is_persisted(self, spark, store):
        store.table("days", BY_MONTH).replace(
            create_dated_df(spark, (JANUARY, 1), (FEBRUARY, 2))
        )
        assert collect_rows(store.table("days").read([FEBRUARY])) == [(FEBRUARY, 2)]
        with pytest.raises(ValueError, match="partitioned by"):
            store.table("days", BY_YEAR).read([JANUARY])

    def test_rejects_rows_outside_overwritten_partitions(self, spark, store):
        table = store.table("days", BY_MONTH)
        table.replace(create_dated_df(spark, (JANUARY, 1)))
        with pytest.raises(ValueError, match="2016-01-01"):
            table.replace_periods(create_dated_df(spark, (JANUARY, 2)), [FEBRUARY])
        assert collect_rows(table.read()) == [(JANUARY, 1)]


class TestScratch:
    def test_scope_cleans_up_only_its_own_checkpoints(self, spark):
        checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
        outer_df = scratch.materialize(spark.range(3))
        initial_entries = set(os.listdir(checkpoint_dir))
        with scratch.scratch_scope():
            assert scratch.materialize(outer_df).count() == 3
            assert len(set(os.listdir(checkpoint_dir)) - initial_entries) == 1
        assert (
            set(os.listdir(checkpoint_dir)) == initial_entries and outer_df.count() == 3
        )


class TestWatchlistFile:
    @pytest.mark.parametrize(
        ("content", "symbols"),
        [
            ("stock_symbol\r\nB\r\n\r\n  \r\n a \r\nB", ["B", " a ", "B"]),
            ("stock_symbol\nNA\nNULL\n#1\n", ["NA", "NULL", "#1"]),
            (
                'note,stock_symbol\n"x,y","A, class ""B"""\nonly a note\n',
                ['A, class "B"'],
            ),
            (
                'stock_symbol\r\n"A\r\nB"\r\n"C\nD"\r\n\t\r\nＥ',
                ["A\r\nB", "C\nD", "\t", "Ｅ"],
            ),
            (
                'stock_symbol\r\n"C\nD"\r\n"E\rF"\r\nstock_symbol',
                ["C\nD", "E\rF", "stock_symbol"],
            ),
            ("\N{BYTE ORDER MARK}stock_symbol\nA\n", ["A"]),
            ("stock_symbol", []),
            ("stock_symbol\r\nA\r\nB\nC\nD\n", ["A", "B", "C", "D"]),
            ("stock_symbol\nA\r\nB\r\nC", ["A", "B", "C"]),
            ('stock_symbol\r\nA"\r\nB\nC\nD\n', ['A"', "B", "C", "D"]),
            (
                'stock_symbol\r\nA"\r\n"x\ny"\nB\nC\r\nD\n',
                ['A"', "x\ny", "B", "C", "D"],
            ),
            ('stock_symbol\nA\r\n"\n"\r\nB\r\nC', ["A", "\n", "B", "C"]),
        ],
    )
    def test_reads_symbols_verbatim(self, spark, tmp_path, content, symbols):
        path = tmp_path / "symbols.csv"
        path.write_bytes(content.encode())
        assert sorted(collect_rows(read_watchlist(spark, str(path)))) == list(
            enumerate(symbols)
        )

    def test_preserves_order_across_input_splits(self, spark, tmp_path):
        symbols = [f"S{i * 7919 % 3001}" for i in range(3000)]
        path = tmp_path / "symbols.csv"
        path.write_bytes("\r\n".join(["stock_symbol", *symbols]).encode())
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
            assert sorted(collect_rows(read_watchlist(spark, str(path)))) == list(
                enumerate(symbols)
            )

    def test_preserves_order_across_files_with_mixed_quoting_and_line_endings(
        self, spark, as_if_large, tmp_path
    ):
        rng, symbols = random.Random(0), []
        fields = [
            "A",
            'B"',
            "",
            '"C,""c"""',
            '"\n"',
            '"D\r\n,""\n""d"',
            '",\n,"',
            '"E"e',
        ]
        for name in "abc":
            separators = rng.choices([",", ",", "\n", "\r\n"], k=200)
            content = "stock_symbol,note\n" + "".join(
                rng.choice(fields) + sep for sep in separators
            )
            (tmp_path / f"{name}.csv").write_bytes(content.encode())
            _, *records = csv.reader(io.StringIO(content, newline=""))
            symbols += [record[0] for record in records if record and record[0]]
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
            assert sorted(collect_rows(read_watchlist(spark, str(tmp_path)))) == list(
                enumerate(symbols)
            )

    def test_unclosed_quote_raises(self, spark, tmp_path):
        (tmp_path / "symbols.csv").write_text('stock_symbol\nA\n"B\nC\n')
        with pytest.raises(ValueError, match="never closed"):
            read_watchlist(spark, str(tmp_path))

    @pytest.mark.parametrize("content", ["", "AAA\nBBB\n", "Stock_Symbol\nAAA\n"])
    def test_missing_header_raises(self, spark, tmp_path, content):
        path = tmp_path / "symbols.csv"
        path.write_text(content)
        with pytest.raises(ValueError, match="stock_symbol"):
            read_watchlist(spark, str(path))


@pytest.mark.parametrize("symbols", [STOCKS, ("0700", "700", "1e3", "2016-01-01")])
def test_symbols_round_trip_through_partition_paths(
    spark, as_if_large, tmp_path, symbols
):
    rows = [(seq, stock) for stock in symbols for seq in (1, 1, 2)] + [
        (3, symbols[0])
    ] * 20
    df = frame(spark, rows, "seq long, stock string")
    write_ticker_partitions(df, str(tmp_path / "tickers"))
    assert_same_rows(
        read_ticker_partitions(spark, str(tmp_path / "tickers"), df.schema), rows
    )


def test_writes_one_file_per_ticker_and_limits_read_tasks(spark, tmp_path):
    sc = spark.sparkContext
    folder = tmp_path / "tickers"
    max_tasks = 2 * sc.defaultParallelism
    rows = [(seq, f"S{seq}") for seq in range(max_tasks + 40)]
    df = frame(spark, rows, "seq long, stock string")
    write_ticker_partitions(df, str(folder))
    assert len(list(folder.glob("stock=*/*"))) == len(rows)

    tracker = sc.statusTracker()
    original_conf = spark.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        result_df = read_ticker_partitions(spark, str(folder), df.schema)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    [listing_job_id] = tracker.getJobIdsForGroup("listing")
    assert (
        tracker.getStageInfo(tracker.getJobInfo(listing_job_id).stageIds[0]).numTasks
        <= max_tasks
    )
    assert spark.conf.getAll == original_conf
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        assert result_df.rdd.getNumPartitions() <= max_tasks
    assert_same_rows(result_df, rows)


class TestDatabase:
    """JDBC tests against an embedded Derby database. No server is started."""

    @pytest.fixture
    def embedded(self, spark):
        return database.Database.from_session(spark)

    @pytest.fixture
    def quotes(self, spark):
        rows = [
            ("A ", "2017-02-01", "", INF, None),
            ("", "2017-02-02", None, None, " 1% "),
        ]
        return staged(spark, schemas.QUOTES, rows)

    def test_load_overwrites_table_and_preserves_values_and_types(
        self, embedded, quotes
    ):
        embedded.replace_all({"quotes": quotes.withColumn("id", F.col("id") + 10)})
        embedded.replace_all({"quotes": quotes})
        assert embedded.read("quotes").dtypes == quotes.dtypes
        assert_same_rows(embedded.read("quotes"), collect_rows(quotes))

    def test_failed_load_leaves_all_tables_unchanged(self, embedded, quotes):
        embedded.replace_all({"first": quotes, "second": quotes})
        long_symbol_df = quotes.withColumn("stock", F.lit("X" * 50))
        with pytest.raises(Exception, match="truncation"):
            embedded.replace_all({"first": quotes.limit(0), "second": long_symbol_df})
        assert embedded.read("first").count() == embedded.read("second").count() == 2

    def test_uses_published_column_names(self, spark, embedded, quotes):
        embedded.replace_all({"quotes": quotes})
        jdbc_columns = spark.read.jdbc(embedded.url, '"quotes"').columns
        assert jdbc_columns == [
            "ID",
            "Date",
            "Market Cap",
            "PEratio",
            "Dividend",
            "Stock",
        ]

    def test_rejects_value_equal_to_infinity_sentinel(self, embedded, quotes):
        with pytest.raises(ValueError, match="largest double"):
            embedded.replace_all(
                {"quotes": quotes.replace(INF, sys.float_info.max, "pe_ratio")}
            )

    def test_task_retry_does_not_duplicate_rows(self, embedded, quotes, monkeypatch):
        original_save = DataFrameWriter.save
        repeat_counts = iter([2, 1])

        def save_repeatedly(writer, **options):
            for _ in range(next(repeat_counts)):
                original_save(writer, **options)

        monkeypatch.setattr(DataFrameWriter, "save", save_repeatedly)
        embedded.replace_all({"quotes": quotes})
        assert_same_rows(embedded.read("quotes"), collect_rows(quotes))

    def test_reads_connection_config_and_omits_password_from_repr(self, spark):
        # The URL and credentials are dummy values; no connection is opened.
        options = {
            "url": "jdbc:postgresql://db.example/stocks",
            "user": "me",
            "password": "made-up",
        }
        conf = {
            database.SETTING_PREFIX + name: value for name, value in options.items()
        }
        with session_settings(spark, conf):
            db = database.Database.from_session(spark)
        assert {"url": db.url, **db.credentials} == options
        assert "made-up" not in repr(db)

    def test_jdbc_url_is_required_on_cluster(self, spark, monkeypatch):
        monkeypatch.setattr(database, "runs_in_one_process", lambda _: False)
        with pytest.raises(RuntimeError, match="jdbc.url"):
            database.Database.from_session(spark)
