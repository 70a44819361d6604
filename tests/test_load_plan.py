import random
from datetime import datetime, timedelta

from fundrecon.operators.load_plan import plan_file_loads

FILES = "file_path string, status string, fund string, year int, month int, arrival timestamp"


def brute_force(files, lines, stored):
    """Walk files in arrival order, keeping the keys of loaded files."""
    outcome, first, taken = {}, {}, {}
    keys_of = {}
    for path, symbol in lines:
        keys_of.setdefault(path, []).append(symbol)
    for path, status, fund, year, month, arrival in sorted(files, key=lambda f: (f[5], f[0])):
        if status != "ok":
            outcome[path] = status
            continue
        keys = [(fund, year, month, s) for s in keys_of.get(path, []) if s is not None]
        if len(keys) != len(set(keys)):
            outcome[path] = "duplicate_in_file"
        elif any(k in stored for k in keys):
            outcome[path] = "duplicate_in_store"
        elif any(k in taken for k in keys):
            outcome[path] = "duplicate_of_file"
            first[path] = min((taken[k] for k in keys if k in taken))[1]
        else:
            outcome[path] = "loaded"
            for k in keys:
                taken[k] = (arrival, path)
    return outcome, first


def run_plan(spark, files, lines, stored):
    f = spark.createDataFrame(files, FILES)
    ln = spark.createDataFrame(lines, "file_path string, symbol string")
    st = spark.createDataFrame(list(stored) or [("x", 0, 0, "x")], "fund string, year int, month int, symbol string")
    if not stored:
        st = st.limit(0)
    rows = plan_file_loads(f, ln, st).collect()
    return ({r.file_path: r.outcome for r in rows},
            {r.file_path: r.first_conflict_file for r in rows if r.first_conflict_file})


def test_chain_of_resends(spark):
    t0 = datetime(2023, 2, 1)
    files = [("a", "ok", "F", 2023, 1, t0), ("b", "ok", "F", 2023, 1, t0 + timedelta(days=1)),
             ("c", "ok", "F", 2023, 1, t0 + timedelta(days=2)), ("d", "no_date", None, None, None, t0),
             ("e", "ok", "F", 2023, 1, t0 + timedelta(days=3)), ("h", "ok", "F", 2023, 1, t0 + timedelta(days=4))]
    # b repeats a key inside itself; c shares a key only with b, so it loads;
    # e shares a key with a; h has no lines (header only).
    lines = [("a", "X"), ("a", None), ("a", None), ("b", "Y"), ("b", "Y"), ("c", "Y"), ("e", "X"), ("e", "Z")]
    got, first = run_plan(spark, files, lines, set())
    assert got == {"a": "loaded", "b": "duplicate_in_file", "c": "loaded", "d": "no_date",
                   "e": "duplicate_of_file", "h": "loaded"}
    assert first == {"e": "a"}


def test_matches_a_sequential_walk(spark):
    rng = random.Random(7)
    t0 = datetime(2023, 1, 1)
    for trial in range(6):
        files, lines = [], []
        for i in range(14):
            month = rng.choice([1, 2])
            status = rng.choice(["ok"] * 6 + ["no_date"])
            files.append((f"f{i:02d}", status, "F" if status == "ok" else None,
                          2023 if status == "ok" else None, month if status == "ok" else None,
                          t0 + timedelta(hours=rng.randint(0, 5))))
            for _ in range(rng.randint(0, 4)):
                lines.append((f"f{i:02d}", rng.choice(["A", "B", "C", "D", "E", None])))
        stored = {("F", 2023, 2, "E")}
        want = brute_force(files, lines, stored)
        assert run_plan(spark, files, lines, stored) == want, trial


def test_lines_are_read_once_to_decide(spark, tmp_path):
    t0 = datetime(2023, 2, 1)
    spark.createDataFrame([("a", "X")], "file_path string, symbol string").write.parquet(str(tmp_path / "lines"))
    lines = spark.read.parquet(str(tmp_path / "lines"))
    files = spark.createDataFrame([("a", "ok", "F", 2023, 1, t0)], FILES)
    stored = spark.createDataFrame([("F", 2023, 1, "Y")], "fund string, year int, month int, symbol string")
    loaded = spark.createDataFrame([("F", 2023, 1, "X", "earlier", t0)],
                                   "fund string, year int, month int, symbol string, source_file string, arrival timestamp")
    plan = plan_file_loads(files, lines, stored, loaded)
    assert plan._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    assert [tuple(r) for r in plan.collect()] == [("a", "duplicate_of_file", "earlier")]
