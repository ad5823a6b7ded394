"""The key index of a ledger against anti-joins with the ledger itself. All rows are made up for the tests."""

import pytest

from rollbook.operators.frontier import ROLL_KEYS, pending_rolls, scraped_rolls
from rollbook.operators.sinks import append_run, whole_run
from rollbook.schemas import ROLL_COLUMNS
from rollbook.plans import jobs
from rollbook.sources import key_index
from rollbook.sources.ledgers import read_roll_ledger

LINKS = [("1", "w1"), ("1", "w2"), ("2", None), (None, "w1"), (None, None), ("", "w1"), ("1", "w1"), ("9", "w9")]


def rolls(spark, pairs):
    rows = [tuple({"msr_no": msr, "work_code": work}.get(c) for c in ROLL_COLUMNS) for msr, work in pairs]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ROLL_COLUMNS))


def bag(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture()
def links(spark):
    return spark.createDataFrame(LINKS, "msr_no string, work_code string")


def open_index(spark, tmp_path):
    return key_index.KeyIndex(spark, str(tmp_path / "it's an index"), ROLL_KEYS, null_safe=True, buckets=8)


def test_every_run_extends_the_index(spark, tmp_path, links):
    ledger = str(tmp_path / "rolls")
    index = open_index(spark, tmp_path)
    assert index.catch_up(ledger, read_roll_ledger) == 0
    assert bag(index.pending(links)) == bag(links)
    for pairs in ([("1", "w1"), ("1", "w1"), (None, None)], [("2", None), ("1", "w1")], [("msr_no", "work_code")]):
        append_run(spark, rolls(spark, pairs), ledger)
        assert index.catch_up(ledger, read_roll_ledger) == 1
        assert index.catch_up(ledger, read_roll_ledger) == 0
        held = read_roll_ledger(spark, ledger)
        for again in (index, open_index(spark, tmp_path)):
            assert bag(again.pending(links)) == bag(pending_rolls(links, held))
            assert bag(again.done(links)) == bag(scraped_rolls(links, held))


def test_a_later_session_opens_the_same_index(spark, tmp_path, links):
    ledger = str(tmp_path / "rolls")
    append_run(spark, rolls(spark, LINKS[:3]), ledger)
    index = open_index(spark, tmp_path)
    index.catch_up(ledger, read_roll_ledger)
    before = bag(index.pending(links))
    spark.sql(f"DROP TABLE {index.table}")  # the session's catalog forgets the table, its files stay
    again = open_index(spark, tmp_path)
    assert again.catch_up(ledger, read_roll_ledger) == 0
    assert bag(again.pending(links)) == before and len(before) == 4


def test_runs_broken_off_are_not_covered(spark, tmp_path, links, monkeypatch):
    ledger, index = str(tmp_path / "rolls"), open_index(spark, tmp_path)
    append_run(spark, rolls(spark, LINKS[:1]), ledger)
    with pytest.raises(RuntimeError), whole_run(spark, ledger) as run_id:
        append_run(spark, rolls(spark, LINKS), ledger, run_id)
        raise RuntimeError("the ledger's job breaks off")
    with monkeypatch.context() as patch:
        patch.setattr(key_index, "create_file", lambda *_: 1 / 0)  # the index's job breaks off before it marks the run
        with pytest.raises(ZeroDivisionError):
            index.catch_up(ledger, read_roll_ledger)
    assert index.catch_up(ledger, read_roll_ledger) == 1
    assert bag(index.pending(links)) == bag(pending_rolls(links, read_roll_ledger(spark, ledger)))
    assert index.pending(links).count() == 6


def test_a_compacted_index_has_one_file_a_bucket_and_the_same_keys(spark, tmp_path, links, monkeypatch):
    ledger, index, other = str(tmp_path / "rolls"), open_index(spark, tmp_path), open_index(spark, tmp_path)
    many = [(str(i), "w") for i in range(100)]
    for _ in range(3):
        append_run(spark, rolls(spark, [*many, *LINKS[:3]]), ledger)
        index.catch_up(ledger, read_roll_ledger)
    expected = bag(pending_rolls(links, read_roll_ledger(spark, ledger)))
    assert len(spark.table(index.table).inputFiles()) == 24
    with monkeypatch.context() as patch:
        patch.setattr(key_index, "create_file", lambda *_: 1 / 0)  # breaks off before the new files count
        with pytest.raises(ZeroDivisionError):
            index.compact()
    assert bag(other.pending(links)) == expected and other.generation == 0
    index.compact()
    index.compact()
    assert spark.table(index.table).count() == 103 and len(spark.table(index.table).inputFiles()) == 8
    for opened in (index, other, open_index(spark, tmp_path)):
        assert opened.catch_up(ledger, read_roll_ledger) == 0
        assert bag(opened.pending(links)) == expected and opened.generation == 2
    monkeypatch.setattr(key_index, "MAX_FILES", 1)
    append_run(spark, rolls(spark, many), ledger)
    assert index.catch_up(ledger, read_roll_ledger) == 1 and index.generation == 3


def test_only_the_links_are_shuffled(spark, tmp_path, links):
    append_run(spark, rolls(spark, LINKS), str(tmp_path / "rolls"))
    index = open_index(spark, tmp_path)
    index.catch_up(str(tmp_path / "rolls"), read_roll_ledger)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = index.pending(links)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "rolls/run=" not in plan


def test_the_report_follows_each_run_without_the_ledgers(spark, tmp_path, data_root):
    """A harvest folder whose roll ledger grows by runs; what is covered once is not read again."""
    given, folder, index = f"{data_root}/sf0.001", str(tmp_path / "harvest"), str(tmp_path / "index")
    for name in ("council_list", "card_frontier", "household_ledger", "roll_links"):
        spark.read.parquet(jobs.table(given, name)).write.parquet(jobs.table(folder, name))
    found = spark.read.parquet(jobs.table(given, "roll_ledger"))
    for part in range(2):
        append_run(spark, found.where(f"pmod(hash(msr_no), 2) = {part}"), jobs.table(folder, "roll_ledger"))
        report = jobs.indexed_progress_report(spark, folder, index)
        assert report.collect() == jobs.progress_report(spark, folder).collect()
        assert not [file for file in report.inputFiles() if "roll_ledger" in file or "household_ledger" in file]
    work = jobs.pending_work(spark, folder, index)
    assert work.where("phase = 'rolls'").count() == jobs.pending_rolls(spark, given).count()
    for plan_of in (jobs.pending_cards, jobs.pending_rolls):
        planned = plan_of(spark, folder, index)
        assert bag(planned) == bag(plan_of(spark, folder))
        assert not [file for file in planned.inputFiles() if "roll_ledger" in file or "household_ledger" in file]
