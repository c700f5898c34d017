"""Owner networks against a union of sets, and homes of owners against a comparison with every home."""

import random
import re
from collections import defaultdict

import pytest

from tessera.plans import owners, runs

SCHEMA = "owner_name string, owner_address string, parcel_id string, property_address string"


def networks(rows):
    """{name: (network, owners, parcels)} by joining sets of names one after another."""
    capitals = str.maketrans("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    root = {r[0]: r[0] for r in rows if r[0] is not None}

    def find(x):
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    first = {}
    for name, address, *_ in rows:
        if name is not None and address is not None and address.count(",") >= 2:
            a, b = find(name), find(first.setdefault(re.sub(" +", " ", address.translate(capitals)).strip(" "), name))
            root[max(a, b)] = min(a, b)
    members, parcels = defaultdict(set), defaultdict(set)
    for name, _, parcel, *_ in rows:
        if name is not None:
            members[find(name)].add(name)
            parcels[find(name)] |= {parcel} - {None}
    return {x: (r, len(members[r]), len(parcels[r])) for x in root for r in [find(x)]}


def check_networks(sales):
    rows = [tuple(r) for r in sales.select("owner_name", "owner_address", "parcel_id").collect()]
    got = [tuple(r) for r in owners.owner_networks(sales).collect()]
    assert len(got) == len({r[0] for r in got})
    assert {r[0]: r[1:] for r in got} == networks(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_networks_of_given_sales(spark, data_root, folder):
    check_networks(runs.sales_rows(spark, str(data_root / folder)))


def test_long_chain_and_crowded_address(spark):
    # Made-up owners: a chain in which each shares an address with the next, and 3,000 at one address.
    order = list(range(60))
    random.Random(1).shuffle(order)
    chain = [(f"C{n:02}", f"{i + d} Elm  st, Alton, TN" if d else f"{i} ELM ST, ALTON, TN ", f"P{i}", None) for i, n in enumerate(order) for d in (0, 1)]
    crowd = [(f"X{i}", "1 A ST, B, TN", f"Q{i % 7}", None) for i in range(3000)]
    alone = [("Y", "P.O. BOX 1, TN", None, None), ("Z", "P.O. BOX 1, TN", "Q1", None), (None, "1 A ST, B, TN", "Q9", None), ("W", None, None, None)]
    check_networks(spark.createDataFrame(chain + crowd + alone, SCHEMA))


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def homes_of_owners(rows):
    capitals = str.maketrans("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    plain = lambda t: re.sub(" +", " ", re.sub(" *, *", ",", t.translate(capitals))).strip(" ")
    homes = defaultdict(list)
    for home in {r[3] for r in rows} - {None}:
        text = plain(home)
        if found := re.findall("[0-9]+", text):
            homes[tuple(found)].append((text, home))
    out = {}
    for address in {r[1] for r in rows} - {None}:
        text = plain(address.rpartition(",")[0] if "," in address else address)
        near = [(distance(text, t), h) for t, h in homes.get(tuple(re.findall("[0-9]+", text)), []) if abs(len(t) - len(text)) <= 2]
        best = min((x for x in near if x[0] <= 2), default=(None, None))
        out[address] = best[::-1]
    return out


def check_homes(sales):
    got = [tuple(r) for r in owners.owner_home_match(sales).collect()]
    assert len(got) == len({r[0] for r in got})
    assert {r[0]: r[1:] for r in got} == homes_of_owners([tuple(r) for r in sales.select("owner_name", "owner_address", "parcel_id", "property_address").collect()])


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_homes_of_given_owners(spark, data_root, folder):
    check_homes(runs.sales_rows(spark, str(data_root / folder)))


def test_misspelt_homes(spark):
    # Made-up addresses, each with up to three random edits; many are short, so that most parts are cut.
    rng = random.Random(2)
    homes = ["".join(rng.choice("AB é,") for _ in range(rng.randrange(7))) + str(rng.randrange(2)) + "".join(rng.choice("AB C,") for _ in range(rng.randrange(6))) for _ in range(150)]
    rows = []
    for home in homes:
        text = list(home)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text) + 1)
            text[at:at + rng.randrange(2)] = rng.choice(["", "A", "X", "1"])
        rows.append(("O", "".join(text) + ", TN", "P", home))
    check_homes(spark.createDataFrame(rows + [("O", None, "P", None), ("O", "", "P", ""), ("O", "7", "P", "7")], SCHEMA))


def test_empty_sales(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert owners.owner_networks(empty).count() == 0 and owners.owner_home_match(empty).count() == 0
