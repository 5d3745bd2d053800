"""Stage-level checkpointing, so that a job can resume after its last completed stage."""

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tagloom.functions.hashing import set_fingerprint
from tagloom.sources import files
from tagloom.sources.lines import require_no_hidden_paths

_log = logging.getLogger(__name__)


def table_fingerprint(df: DataFrame) -> str:
    """Return a short fingerprint that changes whenever the set of distinct rows changes."""
    return df.distinct().agg(set_fingerprint(*df.columns)).first()[0]


def listing_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint file names, sizes and modification times under a path, without reading content."""
    listing = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return table_fingerprint(listing.drop("content"))


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint the listing of raw input files, raising if any of them is hidden."""
    require_no_hidden_paths(spark, path)
    return listing_fingerprint(spark, path)


@dataclass(frozen=True)
class CompletedStage:
    """A completed stage. As an input to a downstream stage, it represents all upstream inputs."""

    folder: str = field(repr=False)
    digest: str


class StageRunner:
    """Runs a job's stages, recording a hash of each stage's inputs in a completion marker.

    Stale output from a run with different inputs or parameters is never treated as complete.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self._output_dir = output_dir

    def folder(self, name: str) -> str:
        """Return the output directory of a stage."""
        return files.join(self._output_dir, name)

    def is_finished(self, name: str, inputs: object) -> bool:
        """Return whether the stage completed for ``inputs``, whose ``repr`` must identify them."""
        return files.read_control_file(self.spark, self._marker(name)) == _hash_inputs(
            inputs
        )

    def run(
        self, name: str, inputs: object, write_fn: Callable[[str], object]
    ) -> CompletedStage:
        """Call ``write_fn`` to overwrite the stage's output, unless it is already complete."""
        if self.is_finished(name, inputs):
            _log.info("stage %s is already finished", name)
        else:
            _log.info("running stage %s", name)
            files.write_note(self.spark, self._marker(name), "")
            write_fn(self.folder(name))
            files.write_note(self.spark, self._marker(name), _hash_inputs(inputs))
        return CompletedStage(self.folder(name), _hash_inputs(inputs))

    def _marker(self, name: str) -> str:
        return files.join(self._output_dir, "_finished", name)


def _hash_inputs(inputs: object) -> str:
    return hashlib.sha256(repr(inputs).encode()).hexdigest()
