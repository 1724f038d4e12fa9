"""Streams over several micro-batches and restarts, on small made-up landings."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil
import uuid
from collections import Counter, defaultdict

import pytest

from ridgeline import jobs
from ridgeline.plans.silver import SALES_COLUMNS
from ridgeline.schemas import LANDED_SALES_SCHEMA
from ridgeline.streaming import sales

DAY = dt.timedelta(days=1)
START = dt.datetime(2025, 1, 1)


def _line(number: str, landed: dt.datetime, **values) -> tuple:
    row = dict(zip(SALES_COLUMNS, (number, "A1", 1, 20250101, None, None, 20, 2, 10))) | values
    return (*row.values(), landed)


@pytest.fixture
def folders(scratch):
    root = f"{scratch}/stream_{uuid.uuid4().hex[:8]}"
    return f"{root}/in", f"{root}/out", f"{root}/progress"


def _land(spark, folder: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, LANDED_SALES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_copies_count_from_the_last_kept_one(spark, folders):
    rng = random.Random(1)
    batches = [
        [_line("SO1", START), _line("SO1", START + 20 * DAY), _line("SO2", START, sls_order_dt=None, sls_ship_dt=20250101)],
        [_line("SO1", START + 40 * DAY), _line("SO2", START, sls_order_dt=20250101), _line("SO1", START + 40 * DAY)],
        [_line("SO1", START + 60 * DAY)]
        + [_line(f"SO{rng.randrange(10, 20)}", START + rng.randrange(60 * 24, 200 * 24) * DAY / 24) for _ in range(200)],
        [_line(f"SO{rng.randrange(10, 20)}", START + rng.randrange(200 * 24, 300 * 24) * DAY / 24) for _ in range(200)],
    ]
    want, last = Counter(), {}
    for batch in batches:
        _land(spark, folders[0], batch)
        got = sales.streaming_sales_dedup(spark, *folders, buckets=3)
        for row in sorted(batch, key=lambda r: r[-1]):
            if row[:-1] not in last or row[-1] - last[row[:-1]] > 30 * DAY:
                want[row] += 1
                last[row[:-1]] = row[-1]
    assert Counter(map(tuple, got.collect())) == want
    assert sum(n for row, n in want.items() if row[0] == "SO1") == 2
    assert sum(n for row, n in want.items() if row[0] == "SO2") == 2


def test_days_close_once_and_late_lines_still_count(spark, folders):
    rng = random.Random(2)
    want = defaultdict(lambda: [0, 0, 0])
    seen_final = Counter()
    for week in range(4):
        rows = []
        for _ in range(60):
            day = START + rng.randrange(7 * week, 7 * week + 7) * DAY
            landed = day + rng.choice([1, 1, 2, 4, 5, 12]) * DAY + rng.choice([0, 1]) * dt.timedelta(microseconds=1)
            rows.append(_line("SO1", landed, sls_order_dt=int(f"{day:%Y%m%d}")))
            late = landed > day + 4 * DAY
            want[day.date()][2 if late else 0] += 1
            want[day.date()][1] += 0 if late else 20
        rows.append(_line("SO1", START + 7 * week * DAY, sls_order_dt=0))
        _land(spark, folders[0], rows)
        got = sales.streaming_daily_revenue(spark, *folders)
        final = Counter(map(tuple, spark.read.parquet(f"{folders[1]}/final/*").drop("batch").collect()))
        assert not seen_final - final
        seen_final = final
    assert {r.order_date: [r.lines, r.revenue or 0, r.late_lines] for r in got.collect()} == dict(want)
    # Most days are final, and their on-time lines stand in one row.
    on_time = Counter(r[0] for r in seen_final.elements() if r[1])
    assert len(on_time) > 15
    # A restart without new lines changes nothing.
    again = sales.streaming_daily_revenue(spark, *folders)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, got.collect()))


@pytest.mark.parametrize("one_file", [False, True])
def test_streams_read_a_table_of_one_or_many_files(spark, folders, tmp_path, one_file):
    table = f"{folders[0]}/crm_sales_details.parquet"
    rows = [_line(f"SO{n}", START) for n in range(6)]
    if one_file:
        _land(spark, str(tmp_path), rows)
        part = next(tmp_path.glob("part-*.parquet"))
        os.makedirs(folders[0])
        shutil.copy(part, table)
    else:
        _land(spark, table, rows[:4])
        _land(spark, table, rows[4:])
    assert jobs.streaming_silver_sales(spark, folders[0]).count() == 6
    assert Counter(map(tuple, jobs.streaming_sales_dedup(spark, folders[0]).collect())) == Counter(rows)
    assert [tuple(r) for r in jobs.streaming_daily_revenue(spark, folders[0]).collect()] == [(START.date(), 6, 120, 0)]


def test_a_stream_without_lines_gives_an_empty_table(spark, folders):
    os.makedirs(folders[0])
    assert sales.streaming_silver_sales(spark, *folders).count() == 0
