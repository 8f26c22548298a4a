"""Small, deliberately dirty synthetic test data for all ten tables.

Amounts are multiples of 1/64 so that the reference SQL sums them without floating-point error.
"""

import csv
import io
import math
from random import Random

from crestcast.functions.cost import LIST_PRICES
from crestcast.schemas import TRACE_SCHEMAS
from tests.support import MONDAY, from_epoch, bucket

DAY = 86_400
TRACE_DAYS = 13
TASK_NAMES = ["train", "Train", "train ", 'a,"b"', "back\\slash", "训练🚀"]
TRACE_POOLS = ["V100", "V100", "V100", "T4", "T4", None, "MISC", "CPU", "v100", "LAB7"]
EDGE_CASE_FIELDS = [
    "NA",
    "None",
    " NA",
    " 8.0e+00 ",
    "-.5",
    "1.",
    "40%",
    "Infinity",
    "1d",
    "٣",
    " ",
]
EDGE_CASE_POOL = ' né, "x"\\ '

# Cluster, pool, first bucket, number of buckets, base load in GPUs, capacity in GPUs.
FLEET = [
    (1, "V100", 0, 620, 20, 32),
    (1, "MISC", 30, 560, 6, 6),
    (1, "P100", 590, 30, 3, 8),
    (1, "CPU", 0, 300, 0, 4),
    (1, EDGE_CASE_POOL, 10, 400, 2, 64),
    (2, "V100", 100, 480, 0, 16),
    (2, "T4", 100, 480, 1, 4000),
    (2, "", 100, 400, 1, 0),
    (3, "T4", 0, 241, 5, None),
    (4, "T4", 0, 246, 5, 8),
    (5, "P100", 7, 1, 5, 8),
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    traces = _generate_traces(rng)
    readings, machines = _generate_fleet(rng)
    return {
        **{
            f"trace_{kind}": _add_dirty_data(rows, rng) for kind, rows in traces.items()
        },
        "landed_lines": _generate_landed_lines(traces, rng),
        "pool_readings": _add_duplicates(readings, rng),
        "fleet_machines": machines,
        "forecast_log": _add_duplicates(_forecasts(readings, rng), rng),
        "gpu_prices": [
            {"gpu_type": pool, "unit_price": price}
            for pool, price in LIST_PRICES.items()
        ],
    }


def _quantize_amount(value: float) -> float:
    return round(value * 64) / 64


def _random_time(seconds: float, rng: Random) -> float:
    """Round a time to a random granularity to cover half-hour, midnight and sub-second cases."""
    granularity = rng.choice([0.25, 1, 1, 60, 1800, 1800, DAY])
    return MONDAY + round((seconds - MONDAY) / granularity) * granularity


def _generate_traces(rng: Random) -> dict[str, list[dict]]:
    traces = {kind: [] for kind in TRACE_SCHEMAS}
    for index, (pool, gpus) in enumerate(
        [
            ("V100", 4),
            ("V100", 2),
            ("T4", 2),
            (None, 1),
            ("MISC", 2),
            ("CPU", 0),
            ("v100", None),
        ]
    ):
        traces["machines"].append(
            {"machine": f"m{index}", "gpu_type": pool, "cap_gpu": gpus}
        )
    traces["machines"] += [
        {"machine": "m0", "cap_gpu": 1},
        {"machine": "idle", "gpu_type": "T4"},
    ]

    for index in range(260):
        job_name = f"job{index}"
        submit_time = _random_time(MONDAY + rng.uniform(0, TRACE_DAYS * DAY), rng)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2])):
            owner = f"user{rng.randrange(4)}"
            traces["jobs"].append(
                {"job_name": job_name, "user_name": owner, "start_time": submit_time}
            )
        for task_name in rng.choices(TASK_NAMES, k=rng.choice([1, 1, 2])):
            start = _random_time(submit_time + rng.choice([0, 0, 30, 900, 20_000]), rng)
            end = _random_time(
                start + rng.choice([-60, 0, 600, 9000, 40_000, 3 * DAY]), rng
            )
            task = {
                "job_name": job_name,
                "task_name": task_name,
                "start_time": start,
                "end_time": end,
            }
            plan_gpu = rng.choice([None, 0, 25, 50, 100, 100, 200])
            pool = rng.choice(TRACE_POOLS)
            traces["tasks"].append({**task, "plan_gpu": plan_gpu, "gpu_type": pool})
            for _ in range(rng.choice([1, 1, 2, 5])):
                worker = {"worker_name": f"w{rng.randrange(4000)}"}
                traces["instances"].append(
                    {**task, **worker, "machine": f"m{rng.randrange(8)}"}
                )
                for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                    gpu_util = rng.choice(
                        [0, 50, _quantize_amount(rng.uniform(0, 140))]
                    )
                    traces["sensors"].append(
                        {**worker, "gpu_wrk_util": gpu_util, "cpu_usage": 80}
                    )
    return traces


def _add_dirty_data(rows: list[dict], rng: Random) -> list[dict]:
    with_nulls = [
        {k: None if rng.random() < 0.02 else v for k, v in row.items()} for row in rows
    ]
    return _add_duplicates(with_nulls, rng)


def _add_duplicates(rows: list[dict], rng: Random) -> list[dict]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 15 + 1)
    rng.shuffle(with_duplicates)
    return with_duplicates


def _generate_landed_lines(traces: dict[str, list[dict]], rng: Random) -> list[dict]:
    lines = [
        ("notes", "not,a,trace"),
        ("Jobs", "a,b,c,d,1,2"),
        ("jobs", None),
        ("instances", ""),
    ]
    for kind, schema in TRACE_SCHEMAS.items():
        lines.append((kind, ",".join(schema.names)))
        for row in rng.choices(traces[kind], k=60):
            row = {
                **row,
                **rng.choice([{}, {"worker_name": f"new{rng.randrange(20)}"}]),
            }
            fields = [row.get(name) for name in schema.names]
            fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
            fields = rng.choice([fields] * 8 + [fields[:-1], [*fields, ""]])
            buffer = io.StringIO()
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
            lines.append((kind, buffer.getvalue()))
    return [
        {"line_id": line_id, "file_kind": kind, "line_text": text}
        for line_id, (kind, text) in enumerate(lines + lines[-70:-60])
    ]


def _generate_fleet(rng: Random) -> tuple[list[dict], list[dict]]:
    readings = []
    machines = [{"cluster_id": 9, "gpu_type": "T4"}]
    for cluster_id, pool, first_bucket, n_buckets, base_load, capacity in FLEET:
        series_key = {"cluster_id": cluster_id, "gpu_type": pool}
        if capacity is not None:
            machine = {**series_key, "gpu_type": None if pool == "MISC" else pool}
            machines += [{**machine, "cap_gpu": capacity / 2}] * 2 + [machine]
        for index in range(first_bucket, first_bucket + n_buckets):
            is_interior = first_bucket < index < first_bucket + n_buckets - 1
            if is_interior and (
                rng.random() < 0.04 or (pool == "MISC" and 200 < index < 300)
            ):
                continue
            ramp = 0.02 if cluster_id == 1 and index < 70 else 1
            load = base_load * ramp * (1 + 0.5 * math.sin(index * math.pi / 24))
            metrics = {
                "util_mean": load * rng.uniform(0.7, 0.9),
                "util_max": load * rng.uniform(0.9, 1.2),
                "plan_mean": load * rng.uniform(0.8, 2),
                "queue_mean": base_load * rng.choice([0, 0, 0.5, rng.random()]),
            }
            reported = {
                k: _quantize_amount(v)
                for k, v in metrics.items()
                if rng.random() > 0.03
            }
            readings.append({**series_key, "bucket_start": bucket(index), **reported})
    return readings, machines


def _forecasts(readings: list[dict], rng: Random) -> list[dict]:
    forecasts = []
    for reading in readings:
        target_time = reading["bucket_start"].timestamp() + rng.choice([0, 0, 0, 1800])
        for model_name in rng.choices(
            ["rule", "rule", "Rule", "desk"], k=rng.randrange(4)
        ):
            forecasts.append(
                {
                    "cluster_id": reading["cluster_id"],
                    "gpu_type": reading["gpu_type"],
                    "model_name": model_name,
                    "bucket_start": from_epoch(target_time),
                    "issued_at": from_epoch(target_time - DAY + 600 * rng.randrange(2)),
                    "predicted_peak": _quantize_amount(
                        reading.get("util_max", 1) * rng.uniform(-0.1, 2)
                    ),
                }
            )
    rng.shuffle(forecasts)
    return [
        {"forecast_id": forecast_id, **row} for forecast_id, row in enumerate(forecasts)
    ]
