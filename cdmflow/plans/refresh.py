"""Updating a stored CDM with deliveries of new records.

The store keeps records and CDM tables in buckets of persons. A delivery is
followed to everyone it affects: the patients of its rows, and those whose
events refer to an encounter of such a patient. Only these persons' rows are
built again, and only the buckets that hold them are written; the files of all
other buckets stay as they are.

Every delivery makes a new version. A small table names the version that each
bucket of each table is read from, and it is replaced last and at once, so an
interrupted update leaves the former state, and earlier versions can be read too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from cdmflow.operators.vocabulary import sent_if_small
from cdmflow.plans.build import CdmBuild
from cdmflow.plans.combine import id_offsets, shift_ids
from cdmflow.plans.schemas import DATE_PAIRS
from cdmflow.session import fresh_path
from cdmflow.sources.stores import PathStore

# Records that arrive in deliveries; patients, providers and the vocabulary are known from the start.
DELIVERED = ["encounters", "conditions", "medications", "immunizations", "procedures", "observations", "devices", "allergies"]
# The tables with rows of persons that are kept up to date.
PERSON_TABLES = ["observation_period", "visit_occurrence", "visit_detail", "condition_occurrence", "drug_exposure",
                 "procedure_occurrence", "device_exposure", "measurement", "observation", "death", "condition_era", "drug_era"]
BUCKETS = 64
_STATE = "name string, bucket int, version int, delivery string"


class RefreshedCdm:
    """A CDM below ``root`` that takes deliveries.

    ``known`` is a store with the patients, providers and vocabulary tables.
    ``options`` go to ``CdmBuild``, such as the death code.
    """

    def __init__(self, spark: SparkSession, root: str, known: PathStore, buckets: int = BUCKETS, **options):
        self.spark, self.root, self.known, self.buckets, self.options = spark, root.rstrip("/"), known, buckets, options
        self.state_store = PathStore(f"{self.root}/state")
        # Empty tables with the columns of the stored ones, which may have no file to tell them.
        self.shapes = PathStore(f"{self.root}/shapes")
        self._places: list | None = None   # the state as last read; each delivery reads it anew
        self._arrived: list[str] = []      # the tables of the delivery that is being applied
        # What doesn't depend on deliveries is built once: persons, providers and the code maps.
        self.base = CdmBuild(spark, known, PathStore(f"{self.root}/base"), **options)

    # -- state --------------------------------------------------------------
    def _state(self, version: int | None = None) -> list:
        """Where each bucket of each table is, a few thousand rows at most."""
        if self._places is None:
            known = self.state_store.has_table(self.spark, "buckets")
            self._places = self.state_store.read(self.spark, "buckets").collect() if known else []
        newest: dict = {}
        for row in self._places:
            if version is None or row.version <= version:
                key = (row.name, row.bucket) if row.bucket >= 0 else (row.name, -row.version)
                if key not in newest or newest[key].version < row.version:
                    newest[key] = row
        return list(newest.values())

    @property
    def version(self) -> int:
        """The number of deliveries applied."""
        return max((r.version for r in self._state()), default=0)

    def _stored(self, kind: str, name: str, places: list[tuple[int, int]]) -> DataFrame | None:
        """The rows in these (version, bucket) places; other folders aren't listed as input files."""
        if not places:
            return None
        shape = self.shapes.read(self.spark, f"{kind}_{name}").schema.add("version", IntegerType()).add("bucket", IntegerType())
        rows = self.spark.read.schema(shape).parquet(f"{self.root}/{kind}/{name}")
        place = F.concat_ws("/", F.col("version").cast("string"), F.col("bucket").cast("string"))
        return rows.where(place.isin([f"{v}/{b}" for v, b in places])).drop("version", "bucket")

    def table(self, name: str, version: int | None = None) -> DataFrame:
        """A table of persons as it is now, or as it was after delivery number ``version``."""
        if name not in PERSON_TABLES:
            return self.base.table(name)
        found = self._stored("cdm", name, [(r.version, r.bucket) for r in self._state(version) if r.name == name and r.bucket >= 0])
        if found is None:
            raise LookupError(f"no delivery has been applied yet, so there is no {name}")
        return found

    def _records(self, name: str, version: int, buckets: list[int] | None = None) -> DataFrame | None:
        """All delivered rows, with those that arrive as ``version``, of the given buckets of patients."""
        versions = [r.version for r in self._state() if r.name == f"records/{name}"]
        versions += [version] if name in self._arrived else []
        wanted = range(self.buckets) if buckets is None else buckets
        return self._stored("records", name, [(v, b) for v in versions for b in wanted])

    def _bucket(self, column: str):
        return F.pmod(F.xxhash64(column), F.lit(self.buckets)).cast("int")

    def _write(self, df: DataFrame, kind: str, name: str, version: int, by: str) -> None:
        self.shapes.write(df.limit(0), f"{kind}_{name}", mode="ignore")
        # Ranges of buckets: few files each, and a person with very many rows is no reason for one huge task.
        rows = df.withColumn("bucket", self._bucket(by)).repartitionByRange("bucket", *df.columns[:3])
        rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/{kind}/{name}/version={version}")

    # -- deliveries -----------------------------------------------------------
    def apply(self, records: dict[str, DataFrame]) -> int:
        """Adds a delivery and returns the store's version.

        ``records`` has the delivered rows of each record table; the first
        delivery is the first load. A delivery that has been applied before is
        recognised by its rows, in any order, and changes nothing.
        """
        records = {name: df for name, df in records.items() if name in DELIVERED}
        self._places = None
        state = self._state()
        delivery = fingerprint(records)
        if any(r.delivery == delivery for r in state):
            return self.version
        version = self.version + 1
        for name, df in records.items():
            self._write(df, "records", name, version, "patient")
        self._arrived = list(records)
        old = {name: self.table(name) for name in PERSON_TABLES} if version > 1 else {}
        if old:
            visitors = self._visitors(version)
            affected = self._affected(version, visitors)
            built = self._rebuilt(affected, visitors, version)
            buckets = [r[0] for r in affected.select(self._bucket("person_id")).distinct().collect()]
        else:
            # The first load is a build of all its records: there is nothing to follow or to leave out.
            built = self._build({name: self._records(name, version) for name in records}, self.base.table("person"))
        offsets = id_offsets(old)
        # Detail ids follow from visit ids, so both move by the same number.
        offsets["visit_detail"] = offsets["visit_occurrence"]
        offsets["person"] = offsets["provider"] = 0
        for name in PERSON_TABLES:
            rows = shift_ids(built.table(name), offsets)
            if old:
                kept = self._stored("cdm", name, [(r.version, r.bucket) for r in state if r.name == name and r.bucket in buckets])
                rows = rows.unionByName(kept.join(affected.select("person_id"), "person_id", "left_anti")) if kept is not None else rows
            self._write(rows, "cdm", name, version, "person_id")
        changed = [(name, b, version, delivery) for name in PERSON_TABLES for b in (buckets if old else range(self.buckets))]
        changed += [(f"records/{name}", -1, version, delivery) for name in records]
        # One row more, so that a delivery without rows is known too.
        changed.append(("delivery", -1, version, delivery))
        earlier = [tuple(r) for r in self._places]
        self.state_store.write(self.spark.createDataFrame(earlier + changed, _STATE).coalesce(1), "buckets")
        self._places, self._arrived = None, []
        return version

    def _visitors(self, version: int) -> DataFrame:
        """Patients whose events name an encounter of another patient, its ``owner``; few, if any."""
        work = PathStore(fresh_path(self.spark, "visitors"))
        named = None
        for name in DELIVERED[1:]:
            events = self._records(name, version)
            if events is not None:
                own = events.select("patient", "encounter")
                named = own if named is None else named.unionByName(own)
        encounters = self._records("encounters", version)
        if named is None or encounters is None:
            return self.spark.createDataFrame([], "patient string, owner string")
        owners = encounters.select(F.col("id").alias("encounter"), F.col("patient").alias("owner"))
        work.write(named.join(owners, "encounter").where("patient <> owner").select("patient", "owner").distinct(), "visitors")
        return work.read(self.spark, "visitors")

    def _affected(self, version: int, visitors: DataFrame) -> DataFrame:
        """The persons whose rows may change: ``person_id`` and ``person_source_value``."""
        persons = self.base.table("person").select("person_id", F.col("person_source_value").alias("patient"))
        named = None
        for name in self._arrived:
            own = self._stored("records", name, [(version, b) for b in range(self.buckets)]).select("patient").distinct()
            named = own if named is None else named.unionByName(own)
        if named is None:
            return persons.limit(0)
        # A new encounter can change the visits of its patient, and so any event that names one of that patient's encounters.
        others = visitors.join(named.select(F.col("patient").alias("owner")), "owner", "left_semi").select("patient")
        work = PathStore(fresh_path(self.spark, "affected"))
        work.write(persons.join(named.unionByName(others).distinct(), "patient", "left_semi"), "persons")
        return work.read(self.spark, "persons")

    def _rebuilt(self, affected: DataFrame, visitors: DataFrame, version: int) -> CdmBuild:
        """A build of the affected persons' tables alone.

        Events of other persons in the same buckets drop out where the build looks up persons.
        """
        patients = affected.select("patient")
        buckets = [r[0] for r in patients.select(self._bucket("patient")).distinct().collect()]
        sources = {name: self._records(name, version, buckets) for name in DELIVERED[1:]}
        encounters = self._records("encounters", version)
        if encounters is not None:
            # Their own encounters, and all those of patients whose encounters their events name.
            owners = patients.unionByName(visitors.join(patients, "patient", "left_semi").select(F.col("owner").alias("patient")))
            sources["encounters"] = encounters.join(sent_if_small(owners.distinct(), "patient"), "patient", "left_semi")
        return self._build(sources, self.base.table("person").join(affected.select("person_id"), "person_id", "left_semi"))

    def _build(self, records: dict[str, DataFrame | None], person: DataFrame) -> CdmBuild:
        sources = {name: rows for name, rows in records.items() if rows is not None}
        for name in DELIVERED[:6]:
            if name not in sources:
                raise LookupError(f"the first delivery must have the table {name}, even if it is empty")
        given = {name: self.base.table(name) for name in ("provider", "source_to_standard_vocab_map", "source_to_source_vocab_map")}
        return CdmBuild(self.spark, self.known, PathStore(fresh_path(self.spark, "refreshed")), sources=sources,
                        given={**given, "person": person}, **self.options)

    # -- report ------------------------------------------------------------------
    def changes(self, before: int, after: int, tables: list[str] | None = None) -> DataFrame:
        """Each person's rows in each table after two deliveries.

        One row per table and person with rows in either: ``rows_before``,
        ``rows_after``, and ``days_after``, the summed length in days of the later
        rows that have a start and an end date.
        """
        out = None
        for name in tables or PERSON_TABLES:
            later = self.table(name, after)
            start, end = DATE_PAIRS.get(name, [(None, None)])[0]
            days = F.datediff(end, start) if start in later.columns and end in later.columns else F.lit(None)
            counts = self.table(name, before).select("person_id", F.lit(1).alias("was"), F.lit(None).cast("long").alias("days")).unionByName(
                later.select("person_id", F.lit(0).alias("was"), days.cast("long").alias("days")))
            part = counts.groupBy("person_id").agg(
                F.sum("was").cast("long").alias("rows_before"), F.sum(1 - F.col("was")).cast("long").alias("rows_after"),
                F.sum("days").alias("days_after")).select(F.lit(name).alias("table_name"), "*")
            out = part if out is None else out.unionByName(part)
        return out


def fingerprint(records: dict[str, DataFrame]) -> str:
    """Tells apart sets of rows; their order doesn't matter, repeated rows do."""
    parts = []
    for name in sorted(records):
        df = records[name]
        row = F.xxhash64(*[F.col(c) for c in sorted(df.columns)]).cast("decimal(38,0)")
        # Nulls are skipped by the hash, so where they are is hashed too.
        nulls = F.xxhash64(F.concat_ws("", *[F.col(c).isNull().cast("int").cast("string") for c in sorted(df.columns)])).cast("decimal(38,0)")
        found = df.agg(F.count("*"), F.sum(row), F.sum(F.xxhash64(row.cast("string"), nulls.cast("string")).cast("decimal(38,0)"))).first()
        parts.append(f"{name}:{found[0]}:{found[1]}:{found[2]}")
    return ";".join(parts)
