"""Payload records from the payload catalog, in documents that refer to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitflow.functions.coerce import json_string
from orbitflow.operators.nested import known_mass_sum
from orbitflow.sources.landed import ENTRY_KEY

RECORD = ("name", "type", "mass_kg", "mass_lbs", "orbit", "customers", "nationalities", "manufacturers")


def fill_in_payloads(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """``entries`` (see :func:`orbitflow.sources.landed.unpack`) with each payload id
    in a document's payloads replaced by its catalog record.

    Ids compare exactly. An id without a record is dropped; payloads already present
    stay, and order is kept. Adds ``resolved``, the number of ids found, and
    ``unresolved``, the ids dropped; both are null where no payload is an id. The raw
    text in ``entry`` stays as it was sent.

    Only ids meet the catalog; a document takes part in one join, with its own records.
    Both joins are by a sort: the catalog's files, and shuffled records, are small for
    what they hold, so Spark would send many whole to the driver and to every executor.
    """
    payloads = F.try_variant_get("entry_v", "$.payloads", "array<variant>")
    ids = F.transform(F.filter(payloads, lambda x: F.schema_of_variant(x) == "STRING"), json_string)
    sent = entries.withColumn("_ids", F.when(F.size(ids) > 0, ids))
    wanted = sent.select(*ENTRY_KEY, F.explode("_ids").alias("payload_id")).distinct()
    record = F.to_json(F.struct(*RECORD, F.col("payload_id").alias("id")))
    found = (wanted.join(catalog.select("payload_id", record.alias("record")).hint("merge"), "payload_id")
             .groupBy(*ENTRY_KEY).agg(F.map_from_entries(F.collect_list(F.struct("payload_id", "record"))).alias("_records")))
    met = sent.join(found.hint("merge"), list(ENTRY_KEY), "left").withColumn(
        "_records", F.coalesce("_records", F.create_map().cast("map<string,string>")))
    missing = F.filter("_ids", lambda x: ~F.map_contains_key("_records", x))
    element = F.transform(payloads, lambda x: F.when(F.schema_of_variant(x) == "STRING", F.try_element_at("_records", json_string(x)))
                          .otherwise(F.to_json(x)))
    filled = F.parse_json(F.concat(F.lit("["), F.array_join(F.filter(element, lambda x: x.isNotNull()), ","), F.lit("]")))
    fields = F.map_filter(F.try_variant_get("entry_v", "$", "map<string,variant>"), lambda k, v: k != "payloads")
    document = F.parse_json(F.to_json(F.map_concat(fields, F.create_map(F.lit("payloads"), filled))))
    return (met.withColumn("entry_v", F.when(F.col("_ids").isNotNull(), document).otherwise(F.col("entry_v")))
            .withColumn("unresolved", missing)
            .withColumn("resolved", F.when(F.col("_ids").isNotNull(), F.size("_ids") - F.size("unresolved")))
            .drop("_ids", "_records"))


def refresh_payloads(launches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Nested ``launches`` (id, doc, ingested_at) with the payloads inside brought up
    to date with the catalog.

    A payload whose id has a record, compared exactly, takes all fields of the record,
    nulls included; others stay, and order is kept. Should an id have several records,
    the one updated last counts. Adds ``refresh``: the number of payloads, of those
    found in the catalog and of those changed, and the known mass before and after.

    Only ids of launches and payloads meet the catalog. A launch then takes part in one
    join, with its own records.
    """
    record = F.struct(*RECORD)
    current = catalog.groupBy("payload_id").agg(F.max_by(record, F.struct("updated_at", record)).alias("record"))
    wanted = launches.select("id", F.explode("doc.payloads.id").alias("payload_id")).distinct()
    records = (wanted.join(current.hint("merge"), "payload_id").groupBy(F.col("id").alias("_launch"))
               .agg(F.map_from_entries(F.collect_list(F.struct("payload_id", "record"))).alias("_records")))
    met = launches.join(records, F.col("id").eqNullSafe(F.col("_launch")), "left")

    def renewed(payload: Column) -> Column:
        found = F.try_element_at("_records", payload["id"])
        return F.when(found.isNull(), payload).otherwise(
            F.struct(*[found[c].alias(c) for c in RECORD], payload["id"].alias("id")))

    before, after = F.col("doc.payloads"), F.col("_payloads")
    changed = F.filter(F.zip_with(before, after, lambda old, new: ~old.eqNullSafe(new)), lambda differs: differs)
    found = F.filter(before, lambda x: F.try_element_at("_records", x["id"]).isNotNull())
    return met.withColumn("_payloads", F.transform(before, renewed)).select(
        "id", F.col("doc").withField("payloads", after).alias("doc"), "ingested_at",
        F.struct(F.size(before).alias("payload_count"), F.size(found).alias("found"), F.size(changed).alias("changed"),
                 known_mass_sum(before).alias("old_mass_kg"), known_mass_sum(after).alias("new_mass_kg")).alias("refresh"))
