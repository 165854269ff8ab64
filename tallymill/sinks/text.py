"""Write reports as directories of text files."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tallymill.plans.workspace import materialize
from tallymill.sinks.quarantine import materialize_with_quarantine
from tallymill.sources import files


@dataclass(frozen=True)
class TextReport:
    """A directory of text files with one line per result row.

    Attributes:
        path: the output directory.
        line: the column or expression that gives each row's output text.
        order: the sort order of the lines when part files are read in name order. Rows are range
            partitioned on all these columns, so a skewed first column does not overload one file.
        replace: whether to overwrite an existing directory instead of failing.
    """

    path: str
    line: Column | str = "out_line"
    order: Sequence[Column | str] = ()
    replace: bool = False

    def check(self, input_df: DataFrame) -> None:
        """Fail if the output exists without ``replace``, or holds a source file of ``input_df``."""
        spark = input_df.sparkSession
        path = str(self.path)
        if not files.exists(spark, path):
            return
        if not self.replace:
            raise FileExistsError(f"output folder already exists: {path}")
        output_uri = urlsplit(files.qualify_path(spark, path))
        output_prefix = output_uri.path.rstrip("/") + "/"
        for input_uri in map(urlsplit, input_df.inputFiles()):
            if input_uri[:2] == output_uri[:2] and f"{input_uri.path}/".startswith(
                output_prefix
            ):
                raise ValueError(f"replacing {path} would destroy the job's own input")

    def write(self, df: DataFrame) -> None:
        """Write ``df``, which should be cheap to recompute. Lines are formatted after sorting."""
        if self.order:
            # A unique tiebreaker lets range partitioning split rows with identical sort keys.
            indexed_df = df.withColumn("_serial", monotonically_increasing_id())
            df = indexed_df.orderBy(*self.order, "_serial")
        mode = "overwrite" if self.replace else "errorifexists"
        df.select(self.line).write.mode(mode).text(str(self.path))

    def publish(
        self, df: DataFrame, rejected: DataFrame | None = None, *, strict: bool = False
    ) -> DataFrame:
        """Write the report, quarantine rejected lines, and return the materialized result.

        With ``strict``, a rejected line fails the job instead. The result is fully materialized
        before the output is modified, so bad input leaves an existing report intact.
        """
        if rejected is None:
            self.check(df)
            materialized_df = materialize(df)
        else:
            self.check(rejected)
            materialized_df = materialize_with_quarantine(
                df, rejected, self.path, strict=strict
            )
        self.write(materialized_df)
        return materialized_df
