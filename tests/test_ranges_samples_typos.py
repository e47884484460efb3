"""Running totals by ranges, samples per group, typing errors, ragged files and the history's older form."""

from __future__ import annotations

import json
import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyloom.operators.running import running_totals
from tallyloom.operators.sample import sample_per_group
from tallyloom.operators.typos import typo_pairs
from tallyloom.plans.consistency import violation_review_sample
from tallyloom.plans.diffs import key_typo_reconciliation
from tallyloom.plans.recovery import grouped_number, history_format_migration, migrated_history
from tallyloom.sources.deliveries import read_deliveries


def test_running_totals_equal_a_window_and_spread_a_large_group(spark):
    # Nine rows of ten are in one group; one value is NULL in some, and a group has no value at all.
    rows = spark.range(3000).select(
        F.when(F.col("id") % 10 > 0, "big").when(F.col("id") % 20 == 0, "small").alias("g"), "id",
        F.when(F.col("id") % 7 > 0, F.col("id") * 31 % 500).alias("v"), F.lit(1).alias("part"))
    got = running_totals(rows, ["g"], [F.desc_nulls_last("v"), F.col("id")], {"upto": F.col("v")})
    order = Window.partitionBy("g").orderBy(F.desc_nulls_last("v"), "id")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    expected = rows.select("*", F.row_number().over(order).cast("long"), F.sum("v").over(so_far), F.sum("v").over(Window.partitionBy("g")))
    assert got.columns == ["g", "id", "v", "part", "place", "upto", "upto_whole"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    with_ranges = rows.repartitionByRange(8, "g", F.desc_nulls_last("v"), "id").where("g = 'big'")
    assert with_ranges.select(F.spark_partition_id()).distinct().count() > 4


def test_rows_that_tie_on_the_order_get_places_of_their_own(spark):
    rows = spark.range(1000).select(F.lit("same").alias("v"))
    assert sorted(r.place for r in running_totals(rows, [], [F.col("v")]).collect()) == list(range(1, 1001))
    assert running_totals(rows.limit(0), [], [F.col("v")], {"n": F.lit(1)}).count() == 0


def test_samples_are_fair_and_do_not_depend_on_storage(spark):
    rows = spark.range(12).select((F.col("id") % 2).alias("g"), F.when(F.col("id") > 1, F.col("id")).alias("name"), "id").cache()
    drawn = Counter()
    for seed in range(120):
        chosen = sample_per_group(rows, "g", ["name", "id"], 3, seed).collect()
        assert Counter(r.g for r in chosen) == {0: 3, 1: 3}
        drawn.update(r.id for r in chosen)
    assert set(drawn) == set(range(12)) and 35 < min(drawn.values()) and max(drawn.values()) < 85  # 60 expected of each
    again = sample_per_group(rows.repartition(5), "g", ["name", "id"], 3, 119)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, chosen), key=str)


def test_review_samples_say_how_many_groups_there_are(spark, sf001):
    everything = violation_review_sample(spark, sf001, k=10**6)
    counts = {r.reason: r["count"] for r in everything.groupBy("reason").count().collect()}
    rows = violation_review_sample(spark, sf001, k=5, seed=3).collect()
    assert Counter(r.reason for r in rows) == {reason: min(5, n) for reason, n in counts.items()}
    assert all(r.reason_groups == counts[r.reason] for r in rows)
    assert {tuple(r) for r in rows} <= {tuple(r) for r in everything.collect()}


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _all_pairs(old, new):
    a, b = ({r for r in side if None not in r} for side in (old, new))
    out = [(*x, *y, sum(map(_edits, x, y))) for x in a - b for y in b - a]
    return sorted(p for p in out if p[-1] <= 2)


def test_typing_errors_pair_up_like_comparing_all_pairs(spark):
    draw, alphabet = random.Random(11), "abñ 1"

    def changed(text: str) -> str:
        at, kind = draw.randrange(len(text) + 1), draw.randrange(3)
        return text[:at] + ("" if kind == 0 else draw.choice(alphabet)) + text[at + (kind < 2) :]

    # Texts of one letter repeat their pieces; lengths lie on both sides of where short texts end.
    old = [(draw.choice(["", "a", "Orvalena"]), "".join(draw.choices(alphabet, k=draw.randrange(22))), "H") for _ in range(150)]
    old += [("a" * n, "", "M") for n in range(8, 24)] + [(None, "x", "H"), ("Orvalena", "x", "H")]
    new = [tuple(changed(p) if draw.random() < 0.5 else p for p in row) for row in old if None not in row] + old[:30] + [(None, "x", "H")]
    schema = "provincia string, municipio string, sexo string"
    one, other = spark.createDataFrame(old * 2, schema), spark.createDataFrame(new, schema)
    keys = ["provincia", "municipio", "sexo"]
    expected = _all_pairs(old, new)
    assert len(expected) > 100
    assert sorted(map(tuple, typo_pairs(one, other, keys).collect())) == expected
    assert sorted((*r[3:6], *r[:3], r[6]) for r in typo_pairs(other, one, keys).collect()) == expected


def test_no_typing_error_between_publications_is_missed(spark, odd):
    keys = ["provincia", "municipio", "sexo"]
    old = spark.read.parquet(f"{odd}/census_rows.parquet").where("source_file = 'poblacion2024.csv'").select(keys).distinct()
    new = spark.read.parquet(f"{odd}/census_revisions.parquet").select(keys).distinct()
    # Only keys of nearly the same length can be two edits apart, which spares plain Python most pairs.
    a, b = ({tuple(r) for r in side.dropna().collect()} for side in (old, new))
    near = [(x, y) for x in a - b for y in b - a if sum(abs(len(p) - len(q)) for p, q in zip(x, y)) <= 2
            and sum(p != q for p, q in zip(x, y)) <= 2]
    expected = sorted((*x, *y, d) for x, y in near if (d := sum(map(_edits, x, y))) <= 2)
    assert sorted(map(tuple, key_typo_reconciliation(spark, odd).collect())) == expected


def test_deliveries_with_other_orders_line_breaks_and_ragged_lines(spark, tmp_path):
    # Made-up files.
    (tmp_path / "a.csv").write_bytes('x;y\n1;2\n"a;""b""";\n3\n4;5;6\n \\t;é\\\n'.encode())
    (tmp_path / "b.csv").write_bytes(b'y;x\r\n"two\nlines";1\r\n"in;three\n\nlines";2;3\r\n9;8\r\n')
    rows = {tuple(r) for r in read_deliveries(spark, f"file://{tmp_path}", ["x", "y"]).collect()}
    assert rows == {
        ("a.csv", "1", "2", None), ("a.csv", 'a;"b"', None, None), ("a.csv", None, None, "3"), ("a.csv", None, None, "4;5;6"),
        ("a.csv", " \\t", "é\\", None), ("b.csv", "1", "two\nlines", None), ("b.csv", None, None, '"in;three\n\nlines";2;3'),
        ("b.csv", "8", "9", None)}


def test_numbers_are_grouped_like_published_ones(spark):
    given = {"1234": "1.234", "-1234": "-1.234", "123": "123", "0": "0", "-123": "-123", "1.50": "1.50", "1E3": "1E3", "9" * 30: ".".join(["999"] * 10)}
    rows = spark.createDataFrame([(k,) for k in given], "d string").select("d", grouped_number(F.col("d")).alias("g")).collect()
    assert {r.d: r.g for r in rows} == given


def test_only_older_history_partitions_are_rewritten(spark, sf001, odd):
    for root in (sf001, odd):
        lines, expected = spark.read.parquet(f"{root}/history_lines.parquet").collect(), []
        parsed = []
        for r in lines:
            try:
                value = json.loads(r.line, parse_int=lambda d: ("number", d), parse_float=lambda d: ("number", d))
            except ValueError:
                continue
            if isinstance(value, dict):
                parsed.append((r.load_date, value))
        older = {d for d, v in parsed if v.get("domain") is None or isinstance(v.get("total"), tuple)}
        group = lambda d: ("-" if d[0] == "-" else "") + f"{int(d.lstrip('-')):,}".replace(",", ".") if d.lstrip("-").isdigit() else d
        for date, v in parsed:
            total = v.get("total")
            domain = v.get("domain") or ("demography" if date in older else None)
            expected.append((date, v.get("provincia"), v.get("municipio"), v.get("sexo"),
                             group(total[1]) if isinstance(total, tuple) else total, domain, date in older))
        got = history_format_migration(spark, root)
        assert got.columns == ["load_date", "provincia", "municipio", "sexo", "total", "domain", "rewritten"]
        assert Counter(map(tuple, got.collect())) == Counter(expected) and 0 < len(older) < len({d for d, _ in parsed})


def test_a_second_migration_finds_nothing_to_do(spark):
    # Made-up lines: a number as total, a missing domain, a broken line, and a partition that is up to date.
    rows = [("d1", "f", '{"total":1234567,"sexo":"M","extra":"\\"total\\": 5"}'), ("d1", "f", '{"total":'),
            ("d1", "f", '{"total":12.50,"domain":"x"}'), ("d2", "f", '{"domain":"x","total":"7"}')]
    first = migrated_history(spark.createDataFrame(rows, "load_date string, file_name string, line string"))
    found = [json.loads(r.line) for r in first.collect() if r.line]
    assert sorted(found, key=str) == sorted([{"sexo": "M", "extra": '"total": 5', "domain": "demography", "total": "1.234.567"},
                                             {"domain": "x", "total": "12.50"}], key=str)
    assert migrated_history(first.where("line IS NOT NULL").select("load_date", "file_name", "line")).count() == 0
