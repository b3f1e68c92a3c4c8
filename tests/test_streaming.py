"""Streaming jobs over files that land in two rounds, with a restart in between.

Each job's final result must equal the batch answer over all rows, and a run
with no new files must change nothing.
"""

import os
import random

import pytest

from roadstats.plans import analyses as A
from roadstats.plans import crashes
from roadstats.plans import questions as Q
from roadstats.plans.report import STANDARD_ANSWERS, summary
from roadstats.plans.secondary import secondary_crashes
from roadstats.sources.tables import CRASHES_COLUMNS, TABLE_NAMES, read_crash_tables, string_schema
from roadstats.streaming import answers, changes, ingest, report_refresh, rollup_merge, secondary
from roadstats.streaming.common import tagged_union
from roadstats.streaming.secondary import stream_secondary_crashes

from .fixture import CSV_TEXT, write_fixture

# Extract columns the streams declare; the hand extract lacks the unused ones.
HAND_COLUMNS = {name: tuple(text.splitlines()[0].split(",")) for name, text in CSV_TEXT.items()}


class Landing:
    """Hand-made extract rows landing as CSV files in two rounds; the second round
    holds the later rows of each table plus one repeated row, arriving late."""

    def __init__(self, root):
        self.root = root
        self.dirs = {name: os.path.join(root, "landing", name) for name in TABLE_NAMES}
        for d in self.dirs.values():
            os.makedirs(d, exist_ok=True)

    def land(self, round_no):
        for name, text in CSV_TEXT.items():
            header, *rows = text.strip().splitlines()
            half = len(rows) // 2
            part = rows[:half] if round_no == 0 else rows[half:] + rows[:1]
            with open(os.path.join(self.dirs[name], f"round{round_no}.csv"), "w", encoding="utf-8") as f:
                f.write("\n".join([header, *part]) + "\n")

    def all_rows_folder(self):
        folder = os.path.join(self.root, "all")
        text = {}
        for name, body in CSV_TEXT.items():
            header, *rows = body.strip().splitlines()
            text[name] = "\n".join([header, *rows, rows[0]]) + "\n"
        return write_fixture(folder, text)


@pytest.fixture()
def landing(tmp_path):
    return Landing(str(tmp_path))


def batch_tables(spark, landing):
    return read_crash_tables(spark, landing.all_rows_folder(), fmt="csv")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_ingest_stores_each_row_once(spark, landing, tmp_path):
    stored = {n: str(tmp_path / "tables" / n) for n in TABLE_NAMES}
    ck = str(tmp_path / "ck")
    landing.land(0)
    ingest.crash_stream_ingest(spark, landing.dirs, stored, ck, columns=HAND_COLUMNS)
    landing.land(1)
    counts = {r[0]: r[1] for r in ingest.crash_stream_ingest(spark, landing.dirs, stored, ck, columns=HAND_COLUMNS).collect()}
    again = {r[0]: r[1] for r in ingest.crash_stream_ingest(spark, landing.dirs, stored, ck, columns=HAND_COLUMNS).collect()}
    expected = {n: len(t.strip().splitlines()) for n, t in CSV_TEXT.items()}
    assert counts == expected == again
    tables = batch_tables(spark, landing)
    assert rows(spark.read.parquet(stored["units"])) == rows(tables.units)


def test_running_two_wheeler_count(spark, landing, tmp_path):
    result, ck = str(tmp_path / "r"), str(tmp_path / "ck")
    landing.land(0)
    answers.stream_two_wheeler_count(spark, landing.dirs["units"], result, ck, columns=HAND_COLUMNS["units"])
    landing.land(1)
    got = answers.stream_two_wheeler_count(spark, landing.dirs["units"], result, ck, columns=HAND_COLUMNS["units"])
    assert rows(got) == rows(A.two_wheeler_units(batch_tables(spark, landing).units))


def test_fatal_makes_pair_across_batches(spark, landing, tmp_path):
    result, ck = str(tmp_path / "r"), str(tmp_path / "ck")
    landing.land(0)
    answers.stream_fatal_no_airbag_makes(
        spark, landing.dirs["primary_person"], landing.dirs["units"], result, ck, columns=HAND_COLUMNS
    )
    landing.land(1)
    got = answers.stream_fatal_no_airbag_makes(
        spark, landing.dirs["primary_person"], landing.dirs["units"], result, ck, columns=HAND_COLUMNS
    )
    tables = batch_tables(spark, landing)
    assert rows(got) == rows(A.fatal_no_airbag_makes(tables.primary_person, tables.units))


def test_alcohol_zips_count_a_crash_once(spark, landing, tmp_path):
    result, ck = str(tmp_path / "r"), str(tmp_path / "ck")
    landing.land(0)
    answers.stream_alcohol_zips_by_crashes(
        spark, landing.dirs["primary_person"], result, ck, columns=HAND_COLUMNS["primary_person"]
    )
    landing.land(1)
    got = answers.stream_alcohol_zips_by_crashes(
        spark, landing.dirs["primary_person"], result, ck, columns=HAND_COLUMNS["primary_person"]
    )
    assert rows(got) == rows(Q.alcohol_zips_by_crashes(batch_tables(spark, landing).primary_person))


def test_rollup_merge_ends_equal_to_batch_rollup(spark, landing, tmp_path):
    store, ck = str(tmp_path / "store"), str(tmp_path / "ck")
    landing.land(0)
    rollup_merge.crash_rollup_stream_merge(spark, landing.dirs, store, ck, columns=HAND_COLUMNS)
    landing.land(1)
    got = rollup_merge.crash_rollup_stream_merge(spark, landing.dirs, store, ck, columns=HAND_COLUMNS)
    again = rollup_merge.crash_rollup_stream_merge(spark, landing.dirs, store, ck, columns=HAND_COLUMNS)
    expected = rows(crashes.crash_rollup(batch_tables(spark, landing)))
    assert rows(got) == expected == rows(again)


def test_replayed_batch_counts_once(spark, tmp_path):
    store, schema = str(tmp_path / "store"), rollup_merge.ROLLUP_SCHEMA
    assert rows(changes.newest(spark, store, schema, "CRASH_ID")) == []
    first = spark.createDataFrame([("1", 1, 0, 0, 0, 0), ("2", 2, 1, 0, 0, 1)], schema)
    second = spark.createDataFrame([("2", 3, 1, 0, 0, 1)], schema)
    for batch_id, batch in enumerate([first, second, second.limit(0)]):
        changes.write_batch(second, store, batch_id)  # an attempt that failed later
        changes.write_batch(batch, store, batch_id)
    assert rows(changes.newest(spark, store, schema, "CRASH_ID")) == [("1", 1, 0, 0, 0, 0), ("2", 3, 1, 0, 0, 1)]
    assert rows(changes.newest(spark, store, schema, "CRASH_ID", before=1)) == [("1", 1, 0, 0, 0, 0), ("2", 2, 1, 0, 0, 1)]


def test_report_refresh_ends_equal_to_batch_report(spark, landing, tmp_path):
    args = (str(tmp_path / "tables"), str(tmp_path / "summary"), str(tmp_path / "ck"))
    landing.land(0)
    report_refresh.crash_report_stream_refresh(spark, landing.dirs, *args, columns=HAND_COLUMNS)
    landing.land(1)
    got = report_refresh.crash_report_stream_refresh(spark, landing.dirs, *args, columns=HAND_COLUMNS)
    assert rows(got) == rows(summary(batch_tables(spark, landing), STANDARD_ANSWERS))


def test_report_refresh_computes_a_batch_once(spark, landing, tmp_path):
    """A batch is parsed from files each time it is computed, so storing four tables from it must not repeat that."""
    seen = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            seen.add(len(frame))
            yield frame

    batch = tagged_union(dict(batch_tables(spark, landing).items()))
    root, summary_path = str(tmp_path / "tables"), str(tmp_path / "summary")
    report_refresh.refresh_writer(root, summary_path, HAND_COLUMNS)(batch.mapInPandas(counted, batch.schema), 0)
    assert seen.value == batch.count() == sum(spark.read.parquet(f"{root}/{name}").count() for name in TABLE_NAMES)
    assert rows(spark.read.parquet(summary_path)) == rows(summary(batch_tables(spark, landing), STANDARD_ANSWERS))


def test_merge_survives_a_failure_after_writing(spark, landing, tmp_path):
    from roadstats.streaming.common import file_stream

    store, ck = str(tmp_path / "store"), str(tmp_path / "ck")
    landing.land(0)
    rollup_merge.crash_rollup_stream_merge(spark, landing.dirs, store, ck, columns=HAND_COLUMNS)
    landing.land(1)

    def fails_after_writing(changed, batch_id):
        changes.write_batch(changed, store, batch_id)
        # Made up for the test: the job dies after storing the batch but before committing it.
        raise RuntimeError("stopped after the write")

    streams = {n: file_stream(spark, n, landing.dirs[n], "csv", HAND_COLUMNS[n]) for n in TABLE_NAMES}
    query = (
        rollup_merge.crash_totals_stream(streams)
        .writeStream.outputMode("update")
        .foreachBatch(fails_after_writing)
        .option("checkpointLocation", ck)
        .trigger(availableNow=True)
        .start()
    )
    with pytest.raises(Exception):
        query.awaitTermination()

    got = rollup_merge.crash_rollup_stream_merge(spark, landing.dirs, store, ck, columns=HAND_COLUMNS)
    assert rows(got) == rows(crashes.crash_rollup(batch_tables(spark, landing)))


def test_report_refresh_survives_a_failure_after_appending(spark, landing, tmp_path):
    from roadstats.streaming.common import file_stream, tagged_union

    tables_root, summary_path, ck = str(tmp_path / "tables"), str(tmp_path / "summary"), str(tmp_path / "ck")
    landing.land(0)
    report_refresh.crash_report_stream_refresh(spark, landing.dirs, tables_root, summary_path, ck, columns=HAND_COLUMNS)
    landing.land(1)
    refresh = report_refresh.refresh_writer(tables_root, summary_path, HAND_COLUMNS)

    def fails_after_appending(batch, batch_id):
        refresh(batch, batch_id)
        # Made up for the test: the job dies after storing the batch but before committing it.
        raise RuntimeError("stopped after the write")

    stream = tagged_union({n: file_stream(spark, n, landing.dirs[n], "csv", HAND_COLUMNS[n]) for n in TABLE_NAMES})
    query = (
        stream.writeStream.foreachBatch(fails_after_appending)
        .option("checkpointLocation", ck)
        .trigger(availableNow=True)
        .start()
    )
    with pytest.raises(Exception):
        query.awaitTermination()

    got = report_refresh.crash_report_stream_refresh(
        spark, landing.dirs, tables_root, summary_path, ck, columns=HAND_COLUMNS
    )
    assert rows(got) == rows(summary(batch_tables(spark, landing), STANDARD_ANSWERS))
    stored_units = spark.read.parquet(f"{tables_root}/units").count()
    assert stored_units == len(CSV_TEXT["units"].strip().splitlines())


def test_secondary_crashes_follow_late_and_corrected_records(spark, tmp_path):
    """After every batch the list equals the batch query over all records so far (made-up rows in random order)."""
    rng = random.Random(6)
    records = []
    for n in range(160):
        minute, north = rng.randrange(24 * 60), 31 + rng.randrange(30) / 1000
        row = (str(n), f"01/0{rng.randint(1, 2)}/2020", f"{minute // 60}:{minute % 60:02}", "A", f"{north}", "-99.0", None, None)
        records += [row, row[:2] + ("NA",) + row[3:]] + [row[:1] + ("01/09/2020",) + row[2:]] * (n % 9 == 0)
    rng.shuffle(records)
    landing, store, ck = str(tmp_path / "landing"), str(tmp_path / "store"), str(tmp_path / "ck")
    sizes = []
    for end in (100, 200, 300, len(records)):
        spark.createDataFrame(records[end - 100 if end != len(records) else 300 : end], string_schema(CRASHES_COLUMNS)).coalesce(1).write.mode("append").parquet(landing)
        got = rows(stream_secondary_crashes(spark, landing, store, ck, "parquet"))
        assert got == rows(secondary_crashes(spark.createDataFrame(records[:end], string_schema(CRASHES_COLUMNS))))
        sizes.append(len(got))
    assert sizes[0] and rows(stream_secondary_crashes(spark, landing, store, ck, "parquet")) == got
    withdrawn = changes.read_batches(spark, f"{store}/entries", "CRASH_ID string, earlier_id string").where("earlier_id is null")
    assert withdrawn.count() > 0


def test_only_small_batches_look_up_the_surroundings_of_their_crashes(spark, tmp_path, monkeypatch):
    """Made-up crashes, all on one road; the last batches bring a few of them and correct one."""
    looked_up, within_reach = [], secondary._within_reach
    monkeypatch.setattr(secondary, "_within_reach", lambda *frames: looked_up.append(1) or within_reach(*frames))
    records = [(str(n), "01/01/2020", f"{n * 7 % 24}:{n * 11 % 60:02}", "A", f"{31 + n % 13 / 500}", "-99.0", None, None) for n in range(90)]
    records += [records[5][:2] + ("23:59",) + records[5][3:]]
    landing, store, ck = str(tmp_path / "landing"), str(tmp_path / "store"), str(tmp_path / "ck")
    calls, start = [], 0
    for end in (40, 84, 88, 91):
        spark.createDataFrame(records[start:end], string_schema(CRASHES_COLUMNS)).coalesce(1).write.mode("append").parquet(landing)
        got = rows(stream_secondary_crashes(spark, landing, store, ck, "parquet"))
        assert got and got == rows(secondary_crashes(spark.createDataFrame(records[:end], string_schema(CRASHES_COLUMNS))))
        calls.append(len(looked_up))
        start = end
    assert calls == [0, 0, 2, 4]


def test_rows_repeated_in_a_batch_change_no_entry(spark, tmp_path):
    """Made-up crashes, all on one road; every row comes three times, also in the batch after."""
    records = [(str(n), "01/01/2020", f"{n % 3}:{n * 11 % 60:02}", "A", f"{31 + n % 7 / 500}", "-99.0", None, None) for n in range(30)]
    landing, store, ck = str(tmp_path / "landing"), str(tmp_path / "store"), str(tmp_path / "ck")
    expected = rows(secondary_crashes(spark.createDataFrame(records, string_schema(CRASHES_COLUMNS))))
    for _ in range(2):
        spark.createDataFrame(records * 3, string_schema(CRASHES_COLUMNS)).write.mode("append").parquet(landing)
        assert expected and rows(stream_secondary_crashes(spark, landing, store, ck, "parquet")) == expected
