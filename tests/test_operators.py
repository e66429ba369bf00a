"""Hand-worked cases and brute-force checks for individual operators."""

import random

import pytest
from pyspark.sql import functions as F

from fennec.functions import datetime as D
from fennec.functions import geo, text
from fennec.operators import filters, ordering, peaks, profiling, splits
from fennec.plans import routes as R
from fennec.sources import ingest


def test_weekday_and_monday_week(spark):
    df = spark.createDataFrame([("2016-01-01",), ("2016-01-03",), ("2016-01-04",)], "d string") \
        .select(F.to_timestamp_ntz("d").alias("ts"))
    got = df.select(D.iso_weekday("ts").alias("w"), D.monday_week("ts").alias("k")).collect()
    assert [(r.w, r.k) for r in got] == [(5, 0), (7, 0), (1, 1)]


def test_monday_week_matches_strftime_over_decades(spark):
    import datetime as dt
    days = spark.range(0, 366 * 12).select(F.date_add(F.lit("1995-01-01").cast("date"), F.col("id").cast("int"))
                                           .alias("d"))
    got = {r.d: r.k for r in days.select("d", D.monday_week("d").alias("k")).collect()}
    for d, k in got.items():
        assert int(dt.date(d.year, d.month, d.day).strftime("%W")) == k


def test_day_first_dates_and_strict_parsing(spark):
    df = spark.createDataFrame([("1-2-2016",), ("15-12-2016",)], "d string")
    assert [r[0].isoformat() for r in df.select(D.parse_day_first("d")).collect()] == ["2016-02-01", "2016-12-15"]
    bad = spark.createDataFrame([("2016/02/01",)], "d string")
    with pytest.raises(Exception):
        bad.select(D.parse_day_first("d")).collect()


def test_weather_rejects_unparseable_measure(spark):
    bad = spark.createDataFrame([("1-1-2016", "cold", "0", "T", "0")],
                                "date string, average_temperature string, precipitation string, "
                                "snow_fall string, snow_depth string")
    with pytest.raises(Exception):
        ingest.parse_weather(bad).collect()
    ok = ingest.parse_weather(bad.withColumn("average_temperature", F.lit("21.5"))).first()
    assert ok.snow_fall == 0.0 and ok.average_temperature == 21.5


def test_sex_status_and_age(spark):
    df = spark.createDataFrame([("Neutered Male", "2 years"), (None, "6 months"), ("Unknown", "13 weeks"),
                                ("Intact Female", "73 days"), ("Spayed Female", None), ("Spayed Female", "3 eons"),
                                ("Spayed Female", "x years"), ("Spayed Female", "1 year")], "s string, a string")
    status, sex = text.sex_status("s")
    got = df.select(status.alias("st"), sex.alias("sx"), text.age_in_years("a").alias("y")).collect()
    assert [(r.st, r.sx) for r in got[:4]] == [("Fixed", "Male"), ("Unknown", "Unknown"), ("Unknown", "Unknown"),
                                                ("Intact", "Female")]
    assert [round(r.y, 9) for r in got] == [2.0, 0.5, 0.25, 0.2, -1.0, -1.0, -1.0, 1.0]


def test_breed_parts_keep_black_tan(spark):
    df = spark.createDataFrame([("Black/Tan Hound Mix",), ("Pit Bull Mix/Boxer",)], "b string")
    got = [r[0] for r in df.select(text.breed_parts("b")).collect()]
    assert got == [["black-tan hound"], ["pit bull ", "boxer"]]


def test_geodesic_hand_cases(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 1.0, 0.0), (40.7, -73.9, 40.7, -73.9)],
                               "a double, b double, c double, d double")
    got = df.select(geo.geodesic_distance("a", "b", "c", "d").alias("g"),
                    geo.meridian_distance("a", "c").alias("ns"), geo.equator_distance("b", "d").alias("ew")).collect()
    assert got[0].g == pytest.approx(111319.491, abs=1e-3)
    assert got[1].g == pytest.approx(110574.389, abs=1e-3)
    assert got[1].ns == pytest.approx(110574.389, abs=1e-3)
    assert got[0].ew == pytest.approx(111319.491, abs=1e-3)
    assert got[2].g == 0.0


def test_geodesic_matches_plain_python(spark):
    rnd = random.Random(7)
    pts = [(rnd.uniform(40.5, 41), rnd.uniform(-74.2, -73.7), rnd.uniform(40.5, 41), rnd.uniform(-74.2, -73.7))
           for _ in range(200)]
    pts += [(0.0, 0.0, 40.75, -73.98), (40.75, -73.98, 40.75, 106.0), (-33.9, 151.2, 51.5, -0.1)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = df.select(geo.geodesic_distance("a", "b", "c", "d").alias("g")).collect()
    for (a, b, c, d), r in zip(pts, got):
        assert r.g == pytest.approx(geo.vincenty_plain(a, b, c, d), rel=1e-9, abs=1e-6)


def test_box_edges_and_nan(spark):
    rows = [("edge", 41.0, -73.9, 40.7, -73.9), ("in", 40.7, -73.9, 40.7, -73.9),
            ("far", 42.0, -73.9, 40.7, -73.9), ("nan", float("nan"), -73.9, 40.7, -73.9)]
    df = spark.createDataFrame(rows, "id string, pickup_latitude double, pickup_longitude double, "
                                     "dropoff_latitude double, dropoff_longitude double")
    assert sorted(r.id for r in filters.inside_bbox(df).collect()) == ["in"]
    assert sorted(r.id for r in filters.outside_bbox(df).collect()) == ["far"]


def test_sigma_rules_are_strict(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([0, 0, 0, 0, 5])], "id long, x double")
    assert [r.id for r in filters.sigma_outliers(df, "x").collect()] == [4]
    assert sorted(r.id for r in filters.sigma_trim(df, "x").collect()) == [0, 1, 2, 3]
    const = spark.createDataFrame([(1, 3.0), (2, 3.0)], "id long, x double")
    assert filters.sigma_trim(const, "x").count() == 0
    assert [r.z for r in filters.sigma_outliers(const, "x").collect()] == [None, None]


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    r = profiling.describe_numeric(df, ["x"]).first()
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 3.25)
    assert r.sd == pytest.approx(1.290994, abs=1e-6)


def _scipy_like_peaks(y, height, distance):
    """Plain-Python peak finder used as the brute-force check."""
    n, cands, i = len(y), [], 1
    while i < n - 1:
        if y[i - 1] < y[i]:
            j = i + 1
            while j < n - 1 and y[j] == y[i]:
                j += 1
            if y[j] < y[i]:
                cands.append((i + j - 1) // 2)
                i = j
                continue
        i += 1
    cands = [p for p in cands if y[p] >= height]
    kept = []
    for p in sorted(cands, key=lambda p: (-y[p], p)):
        if all(abs(p - k) >= distance for k in kept):
            kept.append(p)
    return sorted(kept)


def _peaks_of(spark, y, height, distance):
    df = spark.createDataFrame([("s", float(i), float(v)) for i, v in enumerate(y)], "k string, x double, y double")
    out = peaks.find_peaks(df, "k", "x", "y", {"s": height}, {"s": distance})
    return sorted(r.pos for r in out.collect())


def test_peaks_hand_cases(spark):
    assert _peaks_of(spark, [0, 9, 0, 8, 0, 7, 0], 0, 3) == [1, 5]
    assert _peaks_of(spark, [0, 5, 5, 0], 0, 1) == [1]
    assert _peaks_of(spark, [9, 1, 9], 0, 1) == []


def test_peaks_match_brute_force(spark):
    rnd = random.Random(3)
    for trial in range(6):
        y = [rnd.choice([0, 1, 2, 3, 4, 5, 5, 6]) for _ in range(60)]
        h, d = rnd.choice([0, 3, 5]), rnd.choice([1, 2, 4, 9])
        assert _peaks_of(spark, y, h, d) == _scipy_like_peaks(y, h, d), (y, h, d)


def test_busy_count_counts_repeated_steps(spark):
    rows = [("r1", "A|B|A", "depart|turn|arrive", "none|left|arrive", "A", "A"),
            ("r2", "B|C", "depart|arrive", "none|arrive", "B", "C"),
            ("r3", "A|A|A|C", "depart|turn|turn|arrive", "none|slight left|right|arrive", "A", "C")]
    df = spark.createDataFrame(rows, "id string, street_for_each_step string, step_maneuvers string, "
                                     "step_direction string, starting_street string, end_street string")
    parsed = df.select("id", F.split("street_for_each_step", r"\|").alias("street_for_each_step"))
    busy = R.busy_street_table(df, min_routes=2)
    assert sorted(r.street for r in busy.collect()) == ["A", "C"]
    counts = {r.id: r.busy_street_count for r in R.with_busy_count(parsed, busy).collect()}
    assert counts == {"r1": 2, "r2": 1, "r3": 4}


def test_term_matches_equal_word_by_word_search(spark):
    from fennec.operators.encoding import term_matches
    texts = ["labrador retriever/pit bull", "bull terrier", "pit", "", None, "bull terrier", "x" * 3000]
    terms = ["pit bull", "bull", "terrier bull", "", "retriever", "a r", "xx"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    vocabulary = spark.createDataFrame([(t,) for t in terms], "term string")
    known = {t for t in texts if t is not None}
    words = {(t, v) for t in known for v in terms if all(w in t for w in v.split(" "))}
    whole = {(t, v) for t in known for v in terms if v in t}
    assert sorted(tuple(r) for r in term_matches(df, "t", vocabulary, "term").collect()) == sorted(words)
    assert sorted(tuple(r) for r in term_matches(df, "t", vocabulary, "term", by_word=False).collect()) == sorted(whole)


def test_route_counts_hand_case(spark):
    from fennec.functions.arrays import route_counts
    df = spark.createDataFrame([(["depart", "turn", "fork", "turn"], ["none", "slight left", "left", "straight"])],
                               "m array<string>, d array<string>")
    c = route_counts("m", "d")
    r = df.select(*[v.alias(k) for k, v in c.items()]).first()
    assert (r.turn_left, r.direct_left, r.direct_straight, r.turn, r.fork) == (1, 2, 1, 2, 1)


def test_contiguous_folds_sizes(spark):
    df = spark.createDataFrame([(f"id{i}", i) for i in range(7)], "id string, v int")
    got = ordering.contiguous_folds(df, ["v", "id"], 5).groupBy("fold").count().orderBy("fold").collect()
    assert [r["count"] for r in got] == [2, 2, 1, 1, 1]


def test_global_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    got = ordering.global_positions(df, ["v"], "pos").select("v", "pos").collect()
    assert all(r.v == r.pos for r in got) and len(got) == 5000


def test_holdout_split_stable_and_sized(spark):
    df = spark.range(0, 20000).select(F.concat(F.lit("id"), F.col("id").cast("string")).alias("id"))
    a = splits.holdout_split(df, "id").where("split = 'valid'")
    b = splits.holdout_split(df.repartition(13), "id").where("split = 'valid'")
    assert a.count() == b.count()
    assert a.join(b, "id", "left_anti").count() == 0
    assert abs(a.count() / 20000 - 0.2) < 0.01


def test_stratified_folds_balance(spark):
    rows = [(f"A{i}", ["x", "y", None][i % 3] if i % 7 else "y") for i in range(101)]
    df = spark.createDataFrame(rows, "animal_id string, outcome_type string")
    got = splits.stratified_folds(df, "outcome_type", "animal_id", 2).groupBy("outcome_type", "fold").count()
    sizes = {}
    for r in got.collect():
        sizes.setdefault(r.outcome_type, []).append(r["count"])
    assert all(len(v) == 2 and abs(v[0] - v[1]) <= 1 for v in sizes.values())
    assert sum(sum(v) for v in sizes.values()) == 101


def test_top_k_and_drop_top_k(spark):
    df = spark.createDataFrame([(f"id{i}", v) for i, v in enumerate([5, 9, 9, 1, 7, 3])], "id string, d long")
    top = ordering.top_k(df, "d", "id", 4).orderBy("rank").collect()
    assert [(r["rank"], r.id) for r in top] == [(1, "id1"), (2, "id2"), (3, "id4"), (4, "id0")]
    assert sorted(r.id for r in ordering.drop_top_k(df, "d", "id", 4).collect()) == ["id3", "id5"]


def test_histogram_keeps_empty_bins_and_constant(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (10.0,)], "x double")
    h = profiling.histogram(df, "x", 4).orderBy("bin").collect()
    assert [r.trips for r in h] == [1, 0, 0, 2]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert [r.trips for r in profiling.histogram(const, "x", 3).orderBy("bin").collect()] == [2, 0, 0]


def test_projection_chain_geodesic_matches_plain_python(spark):
    rnd = random.Random(11)
    pts = [(rnd.uniform(40.5, 41), rnd.uniform(-74.2, -73.7), rnd.uniform(40.5, 41), rnd.uniform(-74.2, -73.7))
           for _ in range(200)]
    pts += [(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 1.0, 0.0), (0.0, 0.0, 40.75, -73.98), (40.7, -73.9, 40.7, -73.9),
            (-33.9, 151.2, 51.5, -0.1)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = geo.with_geodesic_distance(df, "a", "b", "c", "d", "g") \
        .select("g", geo.meridian_distance("a", "c").alias("ns")).collect()
    for (a, b, c, d), r in zip(pts, got):
        assert r.g == pytest.approx(geo.vincenty_plain(a, b, c, d), rel=1e-9, abs=1e-6)
        assert r.ns == pytest.approx(geo.vincenty_plain(a, 0.0, c, 0.0), rel=1e-9, abs=1e-6)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_broadcasts_only_under_the_row_bound(spark):
    from fennec.operators import joins
    big = spark.range(0, 200000).select((F.col("id") % 1000).alias("k"), F.col("id").alias("v"))
    lookup = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = joins.lookup_join(big, lookup, "k", "left", max_rows=5000)
        large = joins.lookup_join(big, lookup, "k", "left", max_rows=10)
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large)
        assert small.count() == large.count() == 200000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_relational_helpers(spark):
    from fennec.operators import relational as rel
    df = spark.createDataFrame([("a", "1", None, "T"), ("b", "2", 3.0, "0.5")], "k string, n string, x double, w string")
    assert rel.slice_and_rename(df, 0, 2, ["key", "num"]).columns == ["key", "num"]
    assert [r.n for r in rel.cast_columns(df, ["n"], "int").collect()] == [1, 2]
    with pytest.raises(Exception):
        rel.cast_columns(df, ["k"], "int").collect()
    assert [r.x for r in rel.fill_missing(df, 0).collect()] == [0.0, 3.0]
    assert [r.w for r in rel.replace_values(df, ["w"], {"T": "0"}).collect()] == ["0", "0.5"]
    assert [r.k for r in rel.head_rows(df, "k", 1).collect()] == ["a"]
    assert rel.union_distinct(df, df).count() == 2
    assert sorted(r.value for r in rel.stack_columns(df, ["k", "n"]).collect()) == ["1", "2", "a", "b"]


def test_one_pass_standardizer_equals_two_passes(spark):
    from fennec.operators import encoding
    # a binary flag, a constant, a column with nulls and a plain measure
    df = spark.createDataFrame([(0, 5, None, 1.5), (1, 5, 2.0, -3.0), (1, 5, 4.0, 7.25), (0, 5, None, 0.0)],
                               "flag int, const int, gappy double, x double")
    cols = ["flag", "const", "gappy", "x"]
    two = encoding.fit_standardizer(df, encoding.scalable_by_max(df, cols))
    assert encoding.fit_standardizer_by_max(df, cols) == two
    assert set(two) == {"const", "gappy", "x"}
