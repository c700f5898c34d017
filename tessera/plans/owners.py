"""Who owns property together, and who lives in it: links between owners' names, mailing addresses and homes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.graphs import connected_components
from tessera.session import stored

_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# How many single letters a mailing address may differ from a home's.
MOST_EDITS = 2


def plain_address(c: Column) -> Column:
    """An address in capitals (A to Z only), without spaces at its ends, and with single ones inside."""
    return F.trim(F.regexp_replace(F.translate(c, _LOWER, _UPPER), " +", " "))


def owner_networks(sales: DataFrame) -> DataFrame:
    """Each owner with the network of owners that shared addresses link, and the parcels that network holds.

    Every name is linked to the smallest one at its address, never to all of
    them, so an address shared by very many owners adds one link for each.
    """
    owned = sales.filter(F.col("owner_name").isNotNull())
    address = plain_address(F.col("owner_address"))
    has_street = F.length(F.col("owner_address")) - F.length(F.replace("owner_address", F.lit(","), F.lit(""))) >= 2
    lives = owned.filter(has_street).select(F.col("owner_name").alias("a"), address.alias("address")).distinct()
    links = lives.join(lives.groupBy("address").agg(F.min("a").alias("b")), "address")
    roots = connected_components(links)
    parcels = stored(owned.select("owner_name", "parcel_id").distinct()
                     .join(roots, F.col("owner_name") == F.col("node"), "left")
                     .select("owner_name", F.coalesce("root", "owner_name").alias("network_name"), "parcel_id"), "parcels")
    sizes = parcels.groupBy("network_name").agg(F.count_distinct("owner_name").alias("owner_count"),
                                                F.count_distinct("parcel_id").alias("parcel_count"))
    return (parcels.select("owner_name", "network_name").distinct().join(sizes, "network_name")
            .select("owner_name", "network_name", "owner_count", "parcel_count"))


# Homes of owners ------------------------------------------------------------

def _comparable(address: Column) -> Column:
    return plain_address(F.regexp_replace(address, " *, *", ","))


def _numbers(text: Column) -> Column:
    return F.array_join(F.regexp_extract_all(text, F.lit("[0-9]+"), F.lit(0)), " ")


def _part(length: Column, i: int) -> tuple[Column, Column]:
    """(start, length) of part ``i`` of a text cut into one part more than there may be edits, the last ones longer."""
    n = MOST_EDITS + 1
    size, long = F.floor(length / n).cast("int"), (length % n).cast("int")
    return 1 + i * size + F.greatest(F.lit(0), i - n + long), size + F.when(i >= n - long, 1).otherwise(0)


def _home_parts() -> Column:
    """The parts under which a home's address is filed."""
    length = F.length("text")
    cut = [_part(length, i) for i in range(MOST_EDITS + 1)]
    return F.array(*[F.struct(length.alias("length"), F.lit(i).alias("i"), F.substring("text", *p).alias("part")) for i, p in enumerate(cut)])


def _owner_parts() -> Column:
    """Where an address of few edits must agree with one of a home's parts, for each length that the home's may have.

    Edits before a part move it by their number at most, and those after it have
    to make up for the rest of the difference in length.
    """
    places = []
    for longer in range(-MOST_EDITS, MOST_EDITS + 1):
        length = F.length("text") - longer
        for i in range(MOST_EDITS + 1):
            left, right = i, MOST_EDITS - i
            for move in range(max(-left, longer - right), min(left, longer + right) + 1):
                start, size = _part(length, i)
                part = F.substring("text", start + move, size)
                places.append(F.when((length > 0) & (start + move > 0),
                                     F.struct(length.alias("length"), F.lit(i).alias("i"), part.alias("part"))))
    return F.array_compact(F.array(*places))


def owner_home_match(sales: DataFrame) -> DataFrame:
    """For each mailing address, the recorded property it means, with up to two misspelt letters.

    Addresses match only if they hold the same numbers. Most are equal and found
    at once. Of two others that match, one keeps at least a third of the other's text
    in place, so both meet under that part and their numbers, and only such pairs are compared.
    """
    homes = (sales.filter(F.col("property_address").isNotNull()).groupBy(_comparable(F.col("property_address")).alias("text"))
             .agg(F.min("property_address").alias("home_address")))
    homes = stored(homes.withColumn("numbers", _numbers(F.col("text"))).filter(F.col("numbers") != ""), "homes")
    without_state = F.regexp_replace("owner_address", r",[^,]*\z", "")
    owners = sales.select("owner_address").filter(F.col("owner_address").isNotNull()).distinct()
    owners = owners.select("owner_address", _comparable(without_state).alias("text"))
    known = stored(owners.join(homes.select("text", "home_address"), "text", "left"), "owners")
    unknown = known.filter(F.col("home_address").isNull()).select("text").distinct()
    unknown = unknown.withColumn("numbers", _numbers(F.col("text"))).filter(F.col("numbers") != "")
    filed = homes.select("numbers", "home_address", F.col("text").alias("home"), F.explode(_home_parts()).alias("at")).select("*", "at.*").drop("at")
    asked = unknown.select("numbers", "text", F.explode(_owner_parts()).alias("at")).select("*", "at.*").drop("at")
    edits = F.levenshtein("text", "home", MOST_EDITS)
    near = (asked.join(filed, ["numbers", "length", "i", "part"]).select("text", edits.alias("edit_count"), "home_address")
            .filter(F.col("edit_count") >= 0).groupBy("text").agg(F.min(F.struct("edit_count", "home_address")).alias("best")))
    exact = F.col("home_address").isNotNull()
    return (known.join(near, "text", "left")
            .select("owner_address", F.coalesce("home_address", "best.home_address").alias("home_address"),
                    F.when(exact, 0).otherwise(F.col("best.edit_count")).alias("edit_count")))
