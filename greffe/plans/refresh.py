"""Resumable full refresh pipeline that runs every stage from the raw register to company profiles."""

import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from greffe.operators import gold, registry, reports
from greffe.operators.accounts import YEAR_KEYS, compute_yearly_measures
from greffe.operators.cohort import filter_cohort_records
from greffe.operators.worklist import WORKLIST_KEYS, seed_worklist
from greffe.session import run_concurrently
from greffe.sources.inputs import Inputs
from greffe.sources.table import Table
from greffe.sources.workspace import HadoopFolder, resolve_output_folder

logger = logging.getLogger(__name__)

REQUIRED_INPUTS = [
    "enterprise",
    *registry.CHILD_TABLES.values(),
    "registry_code",
    "ledger",
    "registry_page",
]


@dataclass(frozen=True)
class Stage:
    """A pipeline stage whose output is written to a table.

    ``build`` receives the inputs, followed by the output of each upstream stage in ``needs``. Its result
    overwrites the table, or is upserted if ``is_shared`` is set, to preserve rows from other writers.
    """

    table: str
    keys: Sequence[str]
    needs: Sequence[str]
    build: Callable[..., DataFrame]
    is_shared: bool = False


def _build_silver_stage(inputs: Inputs, nested: DataFrame) -> DataFrame:
    return registry.clean_records(nested, inputs["registry_code"])


def _build_worklist_stage(_: Inputs, silver: DataFrame) -> DataFrame:
    return seed_worklist(filter_cohort_records(silver))


def _build_gold_stage(inputs: Inputs) -> DataFrame:
    return compute_yearly_measures(inputs["ledger"])


def _build_directors_stage(inputs: Inputs, facts: DataFrame) -> DataFrame:
    return gold.director_lists(
        facts.select("enterprise").distinct(), inputs["registry_page"]
    )


def _build_profiles_stage(
    _: Inputs, facts: DataFrame, lists: DataFrame, silver: DataFrame
) -> DataFrame:
    records = gold.nest_years(facts).join(lists, "enterprise", "left")
    return gold.with_year_lists(
        reports.build_profiles(records, registry.with_primary_name(silver))
    )


STAGES = {
    "nested": Stage("nested", registry.RECORD_KEYS, [], registry.nest_register),
    "silver": Stage("silver", registry.RECORD_KEYS, ["nested"], _build_silver_stage),
    "worklist": Stage("worklist", WORKLIST_KEYS, ["silver"], _build_worklist_stage),
    "gold": Stage("gold", YEAR_KEYS, [], _build_gold_stage, is_shared=True),
    "directors": Stage(
        "gold_directors", gold.GOLD_KEYS, ["gold"], _build_directors_stage
    ),
    "profiles": Stage(
        "profiles",
        gold.GOLD_KEYS,
        ["gold", "directors", "silver"],
        _build_profiles_stage,
    ),
}


class RefreshPipeline:
    """A resumable pipeline that refreshes the tables in ``out_dir`` from ``data_dir``.

    A journal records each stage once its table is fully written, and ``run`` skips recorded stages.
    Each ``label``, such as the extract date, has its own journal, so a new label reruns every stage.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str, label: str = "initial"
    ):
        self._inputs = Inputs(spark, data_dir)
        self._journal = HadoopFolder(spark, f"{out_dir}/journal/{label}")
        self.tables = {
            name: Table(spark, f"{out_dir}/{stage.table}", stage.keys)
            for name, stage in STAGES.items()
        }

    def finished(self) -> dict[str, int]:
        """Map each finished stage to the number of the run that finished it."""
        return {
            name: int(self._journal.read_text(name))
            for name in STAGES
            if self._journal.has(name)
        }

    def run(self, validate: Callable[[str, DataFrame], None] | None = None) -> None:
        """Run the unfinished stages in order.

        ``validate`` is called with each stage's name and table contents before the stage is marked as finished.
        If it raises, the run aborts and the next run resumes from that stage.
        """
        finished_stages = self.finished()
        run_number = max(finished_stages.values(), default=0) + 1
        run_concurrently(self._inputs.spark, self._inputs.check, REQUIRED_INPUTS)
        for name, stage in STAGES.items():
            if name in finished_stages:
                continue
            upstream_outputs = [self.tables[dep].read() for dep in stage.needs]
            table = self.tables[name]
            output = stage.build(self._inputs, *upstream_outputs)
            (table.upsert if stage.is_shared else table.replace)(output)
            if validate:
                validate(name, table.read())
            self._journal.publish_text(name, str(run_number))
            logger.info("run %d finished stage %s", run_number, name)

    def report(self) -> DataFrame:
        """Return the position, run number and row count of each finished stage."""
        stage_summaries = [
            self.tables[name]
            .read()
            .selectExpr(
                f"'{name}' AS stage",
                f"{list(STAGES).index(name) + 1} AS position",
                f"{run_number} AS finished_in_run",
                "count(*) AS n_rows",
            )
            for name, run_number in self.finished().items()
        ]
        return reduce(DataFrame.unionByName, stage_summaries)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    label: str = "initial",
) -> DataFrame:
    """Run or resume the refresh from the raw register to company profiles, and return a per-stage report."""
    pipeline = RefreshPipeline(
        spark, data_dir, resolve_output_folder(spark, out_dir), label
    )
    pipeline.run()
    return pipeline.report()


def full_refresh_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_in: str = "gold",
) -> DataFrame:
    """Simulate a failure in one stage of a full refresh, resume it, and report which run finished each stage."""

    def inject_failure(stage: str, _: DataFrame) -> None:
        if stage == stop_in:
            raise InterruptedError(stage)

    pipeline = RefreshPipeline(spark, data_dir, resolve_output_folder(spark, out_dir))
    with suppress(InterruptedError):
        pipeline.run(inject_failure)
    pipeline.run()
    return pipeline.report()
