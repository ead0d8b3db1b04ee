"""The daily run: stage four feeds, clean them, compute P/E ratios and publish five reports."""

import datetime as dt
import logging
import time
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom import schemas
from tickerloom.operators.quotes import DEFAULT_SITE, QuoteSite
from tickerloom.operators.reshape import union_tagged
from tickerloom.operators.valuation import pe_ratios, sort_report
from tickerloom.plans.maintenance import sync_histories_after_full_load
from tickerloom.plans.publishing import REPORTS
from tickerloom.plans.staging import audit_cleaning, clean_tables, load_tables
from tickerloom.schemas import cleaned_name, get_quarantine_table_name
from tickerloom.session import map_concurrently
from tickerloom.sources.csv_reports import ReportFolder
from tickerloom.sources.files import Location
from tickerloom.sources.inputs import MarketData
from tickerloom.sources.store import TableStore

log = logging.getLogger(__name__)

STEPS = ("stage", "clean", "value", "export", "publish")

_RUNS, _SETTINGS = "_runs", "settings.json"


@dataclass(frozen=True)
class RefreshSettings:
    """A run's inputs, output location and timestamp, reused when the run is resumed."""

    input_folder: str
    output_folder: str
    run_ts: dt.datetime
    watchlist_file: str | None = None
    single_file: bool = False
    site: QuoteSite = DEFAULT_SITE

    def to_record(self) -> dict:
        return asdict(self) | {"run_ts": self.run_ts.isoformat()}

    @classmethod
    def from_record(cls, record: dict) -> "RefreshSettings":
        run_ts = dt.datetime.fromisoformat(record["run_ts"])
        site = QuoteSite(**record["site"])
        return cls(**record | {"run_ts": run_ts, "site": site})


def full_refresh(store: TableStore, settings: RefreshSettings) -> DataFrame:
    """Run a full refresh and return its row-count audit. A rerun overwrites all outputs."""
    return Refresh.begin(store, settings).run().audit()


class Refresh:
    """A resumable run that records its completed steps in a persistent journal.

    A step is recorded only after all its output is written, and its journal entry lists the table
    versions it wrote. Later steps read exactly those versions. A failed step stops the run, a
    restart resumes from that step, and no table from another run is ever published.
    """

    def __init__(self, store: TableStore, journal: Location):
        self.store = store
        self.journal = journal
        self.settings = RefreshSettings.from_record((journal / _SETTINGS).read_json())
        self.reports = ReportFolder(Location(store.spark, self.settings.output_folder))

    @classmethod
    def begin(cls, store: TableStore, settings: RefreshSettings) -> "Refresh":
        """Register a new run without executing any steps."""
        run_id = max(map(int, (store.root / _RUNS).names()), default=0) + 1
        journal = store.root / _RUNS / f"{run_id:08d}"
        (journal / _SETTINGS).write_json(settings.to_record())
        return cls(store, journal)

    @classmethod
    def latest(cls, store: TableStore) -> "Refresh":
        """Return the store's most recently started run, whether or not it completed."""
        for name in reversed((store.root / _RUNS).names()):
            journal = store.root / _RUNS / name
            if (journal / _SETTINGS).exists():
                return cls(store, journal)
        raise FileNotFoundError(f"no run has been started in {store.root.uri}")

    def run(self, stop_after: str = STEPS[-1]) -> "Refresh":
        """Execute the pending steps, up to and including ``stop_after``."""
        actions = (self._stage, self._clean, self._value, self._export, self._publish)
        for step, action in zip(STEPS[: STEPS.index(stop_after) + 1], actions):
            if self._record(step).exists():
                log.info("Step %s was finished before", step)
                continue
            start_time = time.monotonic()
            self._record(step).write_json(action())
            log.info("Step %s took %.1f s", step, time.monotonic() - start_time)
        return self

    def finished_steps(self) -> list[str]:
        return [step for step in STEPS if self._record(step).exists()]

    def audit(self) -> DataFrame:
        """Return the row counts before and after each cleaning step of this run."""
        return audit_cleaning(
            self.store, self._staged(), self._record("clean").read_json()
        )

    def quarantined(self) -> DataFrame:
        """Count the rows this run quarantined during staging, by table and reason."""
        reasons_by_table = {
            table: self._written_by("stage", get_quarantine_table_name(table)).select(
                "reason"
            )
            for table in schemas.STAGED_TABLES
        }
        reasons_df = union_tagged(reasons_by_table, "table_name")
        return reasons_df.groupBy("table_name", "reason").agg(
            F.count("*").alias("n_rows")
        )

    def published(self, table: str) -> DataFrame:
        """Read the published report for ``table`` from the output folder."""
        schema = self._report_rows(table).schema
        return self.reports.read(REPORTS[table], schema, self.settings.run_ts)

    def _stage(self) -> dict[str, int]:
        settings = self.settings
        inputs = MarketData(
            self.store.spark, settings.input_folder, settings.watchlist_file
        )
        return load_tables(inputs, self.store, settings.run_ts, site=settings.site)

    def _clean(self) -> dict[str, int]:
        versions = clean_tables(self.store, self._staged())
        sync_histories_after_full_load(
            self.store, lambda table: self.store.read(cleaned_name(table))
        )
        return versions

    def _value(self) -> dict[str, int]:
        prices = self._written_by("clean", cleaned_name(schemas.HISTORY))
        yearly = self._written_by("clean", cleaned_name(schemas.YEARLY_INCOME))
        return self.store.replace_all({schemas.PE_RATIOS: pe_ratios(prices, yearly)})

    def _export(self) -> dict[str, str]:
        def export_draft(table: str) -> tuple[str, str]:
            df = self._report_rows(table)
            single_file = self.settings.single_file
            return table, self.reports.write_draft(REPORTS[table], df, single_file).uri

        return dict(map_concurrently(self.store.spark, export_draft, REPORTS))

    def _publish(self) -> dict[str, str]:
        """Move each draft to its final location, skipping any already moved before a restart."""
        published_uris = {}
        for table, uri in self._record("export").read_json().items():
            draft = Location(self.store.spark, uri)
            target = self.reports.location(REPORTS[table], self.settings.run_ts)
            if draft.exists():
                self.reports.publish(draft, REPORTS[table], self.settings.run_ts)
            elif not target.exists():
                raise FileNotFoundError(
                    f"the draft {uri} was lost before it was published"
                )
            published_uris[table] = target.uri
        return published_uris

    def _staged(self) -> dict[str, DataFrame]:
        return {
            table: self._written_by("stage", table) for table in schemas.STAGED_TABLES
        }

    def _report_rows(self, table: str) -> DataFrame:
        if table == schemas.PE_RATIOS:
            return sort_report(self._written_by("value", table))
        return self._written_by("clean", table)

    def _written_by(self, step: str, table: str) -> DataFrame:
        return self.store.read(table, self._record(step).read_json()[table])

    def _record(self, step: str) -> Location:
        return self.journal / f"{step}.json"
