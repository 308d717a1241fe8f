"""Cache of Avro block validation results, to avoid validating the same file version twice."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from signalyard.columns import PATH, quoted, text_schema
from signalyard.settings import IngestSettings
from signalyard.sources.blocks import unsound_files
from signalyard.sources.probing import DAMAGED, READY
from signalyard.sources.scans import create_empty_df
from signalyard.sources.scratch import materialize_with_metrics
from signalyard.sources.storage import Storage, generate_unique_name

log = logging.getLogger(__name__)

# Keep validating for this long after finding a corrupt file, as the source is likely to send more.
DISTRUST = timedelta(days=7)
# Valid sessions are ingested within a cycle or two, so only their most recent results are needed.
_SOUND_LISTS_READ = 16
_VERDICT = text_schema(PATH, "version", "bad_block")


@dataclass(frozen=True)
class BlockValidationCache:
    """Validation results keyed by session path and version, in `<staging_path>/verdicts`."""

    spark: SparkSession
    settings: IngestSettings

    def are_due(self) -> bool:
        """Return whether files must be validated before admission.

        Validation is required if `verify_blocks` is set or a corrupt file was found recently.
        """
        cutoff = self._folder(f"damaged/{datetime.now(UTC) - DISTRUST:%Y%m%dT%H%M%S}")
        return self.settings.verify_blocks or any(
            path > cutoff for path in self._lists("damaged")
        )

    def applied(self, probed_df: DataFrame) -> DataFrame:
        """Join cached results to the probed sessions and add the `is_judged` flag.

        Sessions known to have a corrupt block get the status `DAMAGED`.
        """
        probed_df = probed_df.drop("is_judged")
        result_paths = self._lists("damaged")
        if self.are_due():
            result_paths += self._lists("sound")[-_SOUND_LISTS_READ:]
        if not result_paths:
            return probed_df.selectExpr("*", "false AS is_judged")
        cached_df = self.spark.read.schema(_VERDICT).parquet(*result_paths)
        results_df = cached_df.groupBy(PATH, "version").agg(
            expr("struct(max(bad_block) AS bad) AS _was")
        )
        overrides = {
            "status": f"if(_was.bad IS NULL, status, '{DAMAGED}') AS status",
            "bad_file": "coalesce(_was.bad, bad_file) AS bad_file",
        }
        select_exprs = (overrides.get(name, quoted(name)) for name in probed_df.columns)
        joined_df = probed_df.join(results_df, [PATH, "version"], "left")
        return joined_df.selectExpr(*select_exprs, "_was IS NOT NULL AS is_judged")

    def judge(self, sessions_df: DataFrame) -> int:
        """Decode the ready sessions that have no cached result, and cache the outcome.

        Expects `sessions_df` to be materialized. Returns the number of corrupt sessions found.
        """
        pending_df = sessions_df.filter(f"status = '{READY}' AND NOT is_judged")
        files_df = pending_df.selectExpr(
            PATH, "version", "explode(files.location) AS location"
        )
        corrupt_df = unsound_files(files_df, self.settings.source_root).selectExpr(
            "location", "substring_index(location, '/', -1) AS bad_block"
        )
        first_bad_file = F.min("bad_block").alias("bad_block")
        results_df = (
            files_df.join(corrupt_df, "location", "left")
            .groupBy(PATH, "version")
            .agg(first_bad_file)
        )
        results = materialize_with_metrics(results_df, bad="count(bad_block)")
        corrupt_count = results.metrics["bad"]
        name = generate_unique_name()
        if corrupt_count:
            log.warning(
                "setting aside %d sessions that can't be decoded", corrupt_count
            )
            results.frame.dropna().write.parquet(self._folder(f"damaged/{name}"))
        if corrupt_count < results.row_count:
            results.frame.filter("bad_block IS NULL").write.parquet(
                self._folder(f"sound/{name}")
            )
        return corrupt_count

    def damaged(self) -> DataFrame:
        """Return the session `path`, `version` and `bad_file` of each cached validation failure."""
        result_paths = self._lists("damaged")
        reader = self.spark.read.schema(_VERDICT)
        failures_df = (
            reader.parquet(*result_paths)
            if result_paths
            else create_empty_df(self.spark, _VERDICT)
        )
        return failures_df.withColumnRenamed("bad_block", "bad_file")

    def _folder(self, relative_path: str) -> str:
        return f"{self.settings.staging_path}/verdicts/{relative_path}"

    def _lists(self, kind: str) -> list[str]:
        directory = self._folder(kind)
        return [
            f"{directory}/{name}"
            for name in Storage(self.spark, directory).names(directory)
        ]
