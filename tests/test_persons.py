"""People found across both user extracts, and their erasure. All rows are made up for the tests."""

import random

from pyspark.sql import functions as F

from galley.plans.persons import golden_records, person_ids
from galley.sources.erasable import UserTables
from tests.frames import frame, ts
from tests.helpers import diff_rows, spark_rows


def _same(text):
    return (text or "").strip().lower()


def _expected(first, second):
    """Merge rows that share a key until nothing changes, then pick each column's value."""
    rows = [(r, 1) for r in first] + [(r, 2) for r in second]
    person = {r["id"]: r["id"] for r, _ in rows}
    changed = True
    while changed:
        changed = False
        for a, _ in rows:
            for b, _ in rows:
                mail = _same(a["email"]) and _same(a["email"]) == _same(b["email"])
                names = [[_same(r[c]) for c in ("first_name", "last_name", "birthdate")] for r in (a, b)]
                if (mail or (all(names[0]) and names[0] == names[1])) and person[a["id"]] != person[b["id"]]:
                    low, high = sorted((person[a["id"]], person[b["id"]]))
                    person = {i: low if p == high else p for i, p in person.items()}
                    changed = True
    found = []
    for p in set(person.values()):
        own = sorted(((r, e) for r, e in rows if person[r["id"]] == p),
                     key=lambda x: (-x[0]["registration_dttm"].timestamp(), x[0]["id"], x[1]))
        pick = lambda c: next((r[c] for r, _ in own if r.get(c) is not None and str(r[c]).strip()), None)
        found.append((p, len({r["id"] for r, _ in own}), *[pick(c) for c in COLUMNS]))
    return found


COLUMNS = ["first_name", "last_name", "email", "gender", "ip_address", "country", "birthdate", "salary", "title",
           "comments", "registration_dttm"]


def _users(seed, n, ids):
    draw = random.Random(seed)
    found = {}
    for _ in range(n):
        i = draw.choice(ids)
        found.setdefault(i, {
            "id": i, "first_name": draw.choice(["Ann", "ann ", "Zoé", "Zoe"]), "last_name": draw.choice("ABCDE"),
            "email": draw.choice([None, "", " \t", *[f"{c}@x.org" for c in "abcdefghijklmnop"], " A@x.org", "B@X.ORG"]),
            "birthdate": draw.choice([None, "", *[f"1/{d}/1990" for d in range(1, 9)]]),
            "salary": draw.choice([None, 1.5, 2.5]), "title": draw.choice([None, " ", "Chef", "Clerk"]),
            "registration_dttm": ts(f"2016-02-0{draw.randint(1, 4)} 10:00:00")})
    rows = list(found.values())
    return rows + rows[:3]


def test_persons_match_pairwise_merging(spark):
    first, second = _users(1, 40, range(1, 60)), _users(2, 40, range(30, 90))
    frames = frame(spark, "user_detail", first), frame(spark, "user_detail_2", second)
    got = golden_records(*frames, person_ids(*frames))
    assert got.columns == ["person_id", "ids", *COLUMNS]
    assert diff_rows(spark_rows(got), _expected(first, second)) == ""


def test_no_users_give_no_persons(spark):
    frames = frame(spark, "user_detail", []), frame(spark, "user_detail_2", [])
    assert golden_records(*frames, person_ids(*frames)).count() == 0


def test_erased_people_stay_away(spark, scratch):
    rows = [{"id": i, "first_name": "A", "last_name": "B", "email": e, "registration_dttm": ts("2016-02-03 10:00:00")}
            for i, e in enumerate(["a@x.org", " A@X.org\t", "b@x.org", None, " ", "b@x.org"])]
    for name in ("user_detail", "user_detail_2"):
        frame(spark, name, rows).write.parquet(f"{scratch}/{name}")
    tables = UserTables(spark, f"{scratch}/raw")
    tables.load("user_detail", f"{scratch}/user_detail")
    before = tables.folders("user_detail")
    requests = spark.createDataFrame([("A@x.org",), (None,), ("",), ("nobody@x.org",)], "email string")
    assert tables.erase(requests) == []
    assert not set(before) & set(tables.folders("user_detail"))

    def ids(schema):
        return sorted(r.id for r in spark.table(f"{schema}.user_detail").collect())

    assert ids("raw_user") == [2, 3, 4, 5] and ids("raw_user_2") == []
    # A later run loads the other extract, and the first one's new file with the same people.
    later = UserTables(spark, f"{scratch}/raw")
    frame(spark, "user_detail", rows).write.mode("append").parquet(f"{scratch}/user_detail")
    for _ in range(2):
        for name in ("user_detail_2", "user_detail"):
            later.load(name, f"{scratch}/{name}")
        assert ids("raw_user_2") == [2, 3, 4, 5] and ids("raw_user") == [2, 2, 3, 3, 4, 4, 5, 5]
    folders = later.folders("user_detail")
    later.erase(requests)
    assert later.folders("user_detail") == folders
    # Folders that another run wrote are replaced, but only reported.
    assert later.erase(spark.createDataFrame([("B@x.org",)], "email string")) == [folders[0]]
    assert ids("raw_user") == [3, 3, 4, 4]
    assert spark.read.parquet(folders[0]).where(F.col("email") == "b@x.org").count() == 2
