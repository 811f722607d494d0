"""Read delivered batches from either the ``store_objects`` table or plain files.

In the file layout, each batch is a directory whose name ends in the batch ID, such as ``batch-17``, and
contains its ``MANIFEST_FILE`` alongside the data. Both sources produce the same measurements and records.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogate.execution import concurrently, lookup
from thermogate.functions.columns import (
    with_columns,
    alias_columns,
    union_by_name,
    text,
)
from thermogate.functions.times import as_utc
from thermogate.schemas import TABLES, ddl
from thermogate.sources import large_files, raw_files, records
from thermogate.sources.formats import read_files, write_table
from thermogate.sources.storage import PersistFn, qualify_path
from thermogate.sources.tables import table_path

MANIFEST_FILE = "trusted_manifest.json"
MEASUREMENT_COLUMNS = (
    "object_uri",
    "area",
    "batch_id",
    "object_key",
    "size_bytes",
    "sha256",
    "records",
)

_PROVENANCE_COLUMNS = ("batch_id", "source_sha256")


class Delivery(Protocol):
    """Interface for reading delivered objects. Parsed records include ``batch_id`` and ``source_sha256``."""

    def measure(self) -> DataFrame:
        """Return the ``MEASUREMENT_COLUMNS`` for every object."""

    def only(self, accepted: DataFrame, snapshot: str | None = None) -> "Delivery":
        """Filter to the accepted objects, keeping their measured checksums. Copy them to ``snapshot`` if given."""

    def csv_records(self, object_key: str, fields: Sequence[str]) -> DataFrame:
        """Return the data records of all CSV objects with this key."""

    def json_records(self, object_key: str, json_keys: Mapping[str, str]) -> DataFrame:
        """Return the parsed lines of all JSON Lines objects with this key."""


@dataclass(frozen=True)
class StoredObjects:
    """A delivery whose objects each fit in one binary value and are measured and parsed directly from that column."""

    objects: DataFrame

    @classmethod
    def of(cls, objects: DataFrame) -> "StoredObjects":
        """Create a delivery from the ``store_objects`` rows in the raw area."""
        return cls(
            with_columns(
                objects.filter("area = 'raw'"), source_sha256="sha2(content_bytes, 256)"
            )
        )

    def measure(self) -> DataFrame:
        return records.measure_objects(self.objects).select(*MEASUREMENT_COLUMNS)

    def only(self, accepted: DataFrame, snapshot: str | None = None) -> Delivery:
        checksums = accepted.selectExpr("object_uri", "sha256 AS source_sha256")
        accepted_objects = self.objects.drop("source_sha256").join(
            checksums, "object_uri"
        )
        return StoredObjects(
            write_table(accepted_objects, snapshot) if snapshot else accepted_objects
        )

    def csv_records(self, object_key: str, fields: Sequence[str]) -> DataFrame:
        return records.csv_records(
            self.objects.filter(f"object_key = {text(object_key)}"),
            fields,
            _PROVENANCE_COLUMNS,
        )

    def json_records(self, object_key: str, json_keys: Mapping[str, str]) -> DataFrame:
        return records.json_records(
            self.objects.filter(f"object_key = {text(object_key)}"),
            json_keys,
            _PROVENANCE_COLUMNS,
        )


def _with_object_metadata(files: DataFrame) -> DataFrame:
    """Set ``area`` to raw and derive ``batch_id`` and ``object_key`` from each file's ``object_uri``."""
    pattern = text(r"((?:(?<=-)-)?\d+)/[^/]*$")
    batch_id_expr = f"try_cast(regexp_extract(object_uri, {pattern}, 1) AS BIGINT)"
    return with_columns(
        files,
        area="'raw'",
        batch_id=f"coalesce({batch_id_expr}, raise_error('the folder of ' || object_uri || ' has no batch number'))",
        object_key="substring_index(object_uri, '/', -1)",
    )


def _list_objects(spark: SparkSession, root: str) -> DataFrame:
    files = with_columns(
        raw_files.list_files(spark, root),
        object_uri=F.concat(F.lit(f"{qualify_path(spark, root)}/"), "path"),
    )
    return _with_object_metadata(files).filter(f"object_key != {text(MANIFEST_FILE)}")


@dataclass(frozen=True)
class DeliveredFiles:
    """A delivery of arbitrarily large files. Each is hashed once as a stream and parsed once in input splits."""

    root: str
    files: DataFrame
    csv: DataFrame
    lines: DataFrame
    keep: PersistFn

    @classmethod
    def scan(
        cls, spark: SparkSession, root: str, persist: PersistFn
    ) -> "DeliveredFiles":
        """Read the files under ``root``. ``persist`` must retain their raw lines for as long as the result is used."""
        scan_results = concurrently(
            spark,
            lambda: persist(raw_files.hash_files(_list_objects(spark, root), root)),
            lambda: large_files.number_csv_records(spark, root, persist, "*.csv"),
            lambda: large_files.number_lines(spark, root, persist, "*.jsonl"),
        )
        return cls(root, *scan_results, persist)

    def measure(self) -> DataFrame:
        records_by_file = union_by_name([self.csv, self.lines]).groupBy(
            *alias_columns(object_uri="source_object")
        )
        with_counts = self.files.join(
            records_by_file.agg(*alias_columns(records="max(source_row)")),
            "object_uri",
            "left",
        )
        return with_counts.fillna({"records": 0}).select(*MEASUREMENT_COLUMNS)

    def only(self, accepted: DataFrame, snapshot: str | None = None) -> Delivery:
        accepted_files = self.keep(self.files.join(accepted, "object_uri", "left_semi"))
        if snapshot:
            copied_files = raw_files.hash_files(
                accepted_files.selectExpr("path", "sha256 AS verified"),
                self.root,
                snapshot,
            )
            if mismatch := self.keep(copied_files).filter("sha256 != verified").first():
                raise RuntimeError(f"{mismatch.path} changed while it was being staged")
        return replace(self, files=accepted_files)

    def csv_records(self, object_key: str, fields: Sequence[str]) -> DataFrame:
        return large_files.parse_numbered_csv(
            self._of(self.csv, object_key), fields, self.keep
        )

    def json_records(self, object_key: str, json_keys: Mapping[str, str]) -> DataFrame:
        return records.parse_json_lines(self._of(self.lines, object_key), json_keys)

    def _of(self, numbered_records: DataFrame, object_key: str) -> DataFrame:
        provenance = self.files.selectExpr(
            "object_uri AS source_object", "batch_id", "sha256 AS source_sha256"
        )
        matching_records = numbered_records.filter(
            f"endswith(source_object, {text('/' + object_key)})"
        )
        return lookup(
            matching_records,
            provenance,
            ["source_object"],
            "inner",
            spread_by=["source_row"],
            salts=64,
        )


def read_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Read the manifest files under ``root`` as ``trusted_manifests`` rows."""
    manifest_schema = text(
        ddl({name: TABLES["trusted_manifests"][name] for name in ("as_of", "objects")})
    )
    files = read_files(spark, root).filter(
        f"_metadata.file_name = {text(MANIFEST_FILE)}"
    )
    parsed = _with_object_metadata(
        with_columns(
            files,
            object_uri="path",
            parsed=f"from_json(string(content), {manifest_schema})",
        )
    )
    return parsed.selectExpr(
        "batch_id", "regexp_replace(path, '/[^/]*$', '') AS folder_uri", "parsed.*"
    )


def import_deliveries(spark: SparkSession, root: str, data_dir: str) -> str:
    """Load delivered files (up to 2 GB each) into ``store_objects`` and ``trusted_manifests`` in a new data directory."""
    non_empty_files = read_files(spark, root).selectExpr(
        "path AS object_uri",
        "content AS content_bytes",
        f"{as_utc('modificationTime')} AS stored_at",
    )
    empty_files = with_columns(
        _list_objects(spark, root).filter("size_bytes = 0"), content_bytes="X''"
    )
    objects = union_by_name(
        [
            _with_object_metadata(non_empty_files).filter(
                f"object_key != {text(MANIFEST_FILE)}"
            ),
            empty_files,
        ]
    )
    write_table(
        objects.select(*TABLES["store_objects"]), table_path(data_dir, "store_objects")
    )
    write_table(read_manifests(spark, root), table_path(data_dir, "trusted_manifests"))
    return data_dir


def export_deliveries(objects: DataFrame, root: str) -> None:
    """Write the raw objects as files, byte for byte. Keys are percent-encoded to prevent path traversal."""
    file_name_expr = "regexp_replace(url_encode(object_key), '^(?=[._]|$)', '%00')"
    files = with_columns(
        objects.filter("area = 'raw'"),
        path=f"concat('batch-', batch_id, '/', {file_name_expr})",
    )
    raw_files.write_files(with_columns(files, content="content_bytes"), root)
