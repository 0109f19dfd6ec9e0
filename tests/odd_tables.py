"""Small input tables in which nearly every row is an edge case.

All IDs and texts are synthetic; the malformed dates and the SQL-injection-style ID are deliberate.
"""

import copy
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from depositcast import schemas, spec
from depositcast.operators.preprocessing import MODEL_INPUTS
from tests.builders import DEPOSIT, TRANSFER, leaf, split, write_parquet

SCHEMAS = {
    "web_sessions": schemas.SESSIONS,
    "stored_predictions": schemas.PREDICTIONS,
    "score_batches": schemas.SCORE_BATCHES,
    "lookup_requests": schemas.LOOKUP_REQUESTS,
    "training_extract": schemas.TRAINING_EXTRACT,
    "model_registry": schemas.REGISTRY,
    "model_trees": schemas.TREES,
    "evaluation_log": schemas.EVALUATIONS,
    "job_triggers": schemas.JOB_TRIGGERS,
}

HOT_KEY_USER = "kiosk"
# The NFC and NFD forms of "é" must stay distinct; the last two IDs sort differently in UTF-8 and UTF-16.
EDGE_CASE_USERS = [
    "",
    " ",
    "u1 ",
    "U1",
    "null",
    "x' OR '1'='1",
    "é",
    "é",
    "～",
    "\U00010400",
]
USERS = [HOT_KEY_USER, *EDGE_CASE_USERS, *[f"u{number}" for number in range(50)]]

PROBAS = [None, math.nan, math.inf, -0.25, 1.5, 0.0, -0.0, 0.3, 0.5, 0.5, 1.0, 5e-324]
WEEKS = [
    "",
    "2024-4-8",
    "2024-02-30",
    "2024-04-29 ",
    "2024-04-29\n",
    "2024-04-24",
    "9999-12-31",
]
PORTFOLIOS = [
    "",
    " ",
    "sin tenencia",
    " sin tenencia",
    "  sin tenencia",
    "sin tenencia sin tenencia",
    "bonos-usd ",
    "bonos-usd  fima-ars",
    "xacciones-arsx\n plazos-fijos-usd",
    "BONOS-USD bonos_ars",
    " " + " ".join(spec.PRODUCTS * 40),
]
MODELS = {
    "2024-03-05": "prefix-2024-03-05.pkl",
    "2024-03-20": "without-trees",
    "2024-04-01": "prefix-2024-04-01.pkl",
    "2024-05-01": "prefix-2024-05-01.pkl",
    "2024-05-06": "odd/name=%20 [x]*",
    "2024-5-1": "badly-dated",
}


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    tables = {
        "web_sessions": _make_sessions(rng),
        "stored_predictions": _make_predictions(rng),
        "score_batches": _make_score_batches(rng),
        "lookup_requests": _make_requests(rng),
        "training_extract": _make_training_extract(rng),
        "model_registry": _make_registry(rng),
        "model_trees": _make_trees(rng),
        "evaluation_log": _make_evaluations(rng),
        "job_triggers": _make_triggers(),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_parquet(output_dir / f"{name}.parquet", rows, SCHEMAS[name])
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for name, schema in SCHEMAS.items():
        write_parquet(output_dir / f"{name}.parquet", [], schema)
    return str(output_dir)


def make_random_tree(rng: random.Random, max_depth: int) -> list[dict]:
    """Build a random decision tree. Probabilities are multiples of 1/8 so their sums are exact."""
    nodes: list = []

    def build_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        nodes.append(leaf(rng.randint(0, 8) / 8))
        if remaining_depth and rng.random() < 0.85:
            feature = rng.choice([*MODEL_INPUTS, *spec.SCALED_FEATURES * 3])
            is_scaled = feature in spec.SCALED_FEATURES
            threshold = rng.uniform(-0.4, 0.4) if is_scaled else rng.choice([0.0, 0.5])
            children = build_subtree(remaining_depth - 1), build_subtree(
                remaining_depth - 1
            )
            nodes[node_index] = split(
                feature, threshold, *children, nodes[node_index]["proba"]
            )
        return node_index

    build_subtree(max_depth)
    return nodes


def _with_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 5)


def _proba(rng: random.Random) -> float | None:
    return rng.choice(PROBAS) if rng.random() < 0.4 else rng.randint(0, 40) / 40


def _make_dimensions(
    rng: random.Random, choices_by_index: dict[int, list]
) -> list | None:
    """Generate custom dimensions with missing, null, duplicate and unrelated entries."""
    if rng.random() < 0.05:
        return rng.choice([None, []])
    entries = [
        {"index": index, "value": None if rng.random() < 0.05 else rng.choice(choices)}
        for index, choices in choices_by_index.items()
        for _ in range(rng.choices([0, 1, 2], [8, 90, 2])[0])
    ]
    unrelated_entries = [
        None,
        {"index": None, "value": "u1"},
        {"index": 7, "value": "web"},
    ]
    entries += rng.choices(unrelated_entries, k=rng.randint(0, 2))
    rng.shuffle(entries)
    return entries


def _make_hit(rng: random.Random) -> dict | None:
    event = {
        "event_category": rng.choice(
            [DEPOSIT, DEPOSIT, TRANSFER, DEPOSIT.lower(), None]
        ),
        "event_action": rng.choice(["Success", "Success", "success", "Success ", None]),
    }
    sections = [
        "inversiones",
        "Inversiones",
        "",
        *[f"s{number}" for number in range(12)],
    ]
    hit = {
        "offset_ms": rng.choice([None, 0, 10]),
        "page_path": rng.choice([None, "/", "null"]),
        "event_info": rng.choice([None, event]),
        "custom_dimensions": _make_dimensions(rng, {4: sections}),
    }
    return None if rng.random() < 0.03 else hit


def _make_deposit_steps(seed: int) -> list[dict]:
    """Generate Start and Confirm hits with null, tied, negative or one-week offsets."""
    rng = random.Random(seed)
    return [
        {
            "offset_ms": rng.choice([None, 0, 0, 10, -10, 168 * 3_600_000]),
            "event_info": {"event_category": DEPOSIT, "event_action": action},
        }
        for action in rng.choices(["Start", "Confirm"], k=rng.randint(0, 2))
    ]


def _make_sessions(rng: random.Random) -> list[dict]:
    days = [
        date(2024, 1, 1) + timedelta(n)
        for n in [*range(0, 110, 9), *range(110, 141, 2), 139]
    ]
    rows = []
    for visit_index in range(1500):
        day = rng.choice(days)
        started_at = datetime(day.year, day.month, day.day, rng.choice([0, 2, 23]), 30)
        started_at -= timedelta(rng.choices([0, 1, 9, -1], [85, 5, 7, 3])[0])
        user = HOT_KEY_USER if rng.random() < 1 / 3 else rng.choice(USERS)
        dimension_choices = {
            19: [user],
            2: ["MASIVO", "EMINENT", "masivo", "", "NULL"],
            35: ["si", "no", "sí", "SI"],
            36: PORTFOLIOS,
        }
        hits = [_make_hit(rng) for _ in range(rng.randint(0, 6))]
        hits += _make_deposit_steps(visit_index) if hits else []
        rows.append(
            {
                "visit_id": visit_index // 2,
                "visitor_id": USERS.index(user) + (rng.random() < 0.03),
                "session_date": day,
                "visit_date": rng.choice(
                    [f"{started_at:%Y%m%d}"] * 8 + [None, f"{started_at:%Y-%m-%d}"]
                ),
                "started_at": started_at,
                "device": rng.choice([None, "mobile"]),
                "custom_dimensions": _make_dimensions(rng, dimension_choices),
                "hits": None if rng.random() < 0.03 else hits,
            }
        )
    near_duplicates = [
        {**copy.deepcopy(rows[1]), **overrides}
        for overrides in (
            {"hits": None},
            {"hits": []},
            {"hits": [None]},
            {"hits": [{}]},
            {"hits": [{"event_info": {"event_category": "a"}}]},
            {"hits": [{"event_info": {"event_action": "a"}}]},
            {"started_at": rows[1]["started_at"] + timedelta(microseconds=1)},
        )
    ]
    return _with_duplicates(rng, rows) + near_duplicates


def _make_predictions(rng: random.Random) -> list[tuple]:
    weeks = ["2024-04-29"] * 20 + ["2024-04-01", "2024-05-06", "2024-05-13", *WEEKS]
    users = [*USERS[:-6], "left-long-ago"]
    models = list(MODELS.values())
    return [
        (user, _proba(rng), rng.choice(models), rng.choice(weeks)) for user in users
    ]


def _make_score_batches(rng: random.Random) -> list[tuple]:
    week_by_batch = {
        -3: "2024-05-06",
        2: "2024-04-22",
        7: "2024-04-29",
        8: "2024-04-22",
        9: "2024-06-03",
    }
    rows = [
        (
            batch_id,
            user,
            _proba(rng),
            rng.choice("mmmn"),
            rng.choice([week] * 40 + WEEKS),
        )
        for batch_id, week in week_by_batch.items()
        for user in rng.sample([*USERS, "new-user"], 50)
    ]
    return _with_duplicates(rng, [*rows, (2**40, HOT_KEY_USER, 0.5, "", "2024-05-13")])


def _make_requests(rng: random.Random) -> list[tuple]:
    user_ids = [HOT_KEY_USER] * 30 + [None] * 8 + ["unknown", "x" * 5000, *USERS]
    start = datetime(2024, 4, 20)
    rows = [
        (n, start + timedelta(hours=rng.randrange(600)), rng.choice(user_ids))
        for n in range(400)
    ]
    return _with_duplicates(rng, rows)


def _make_training_extract(rng: random.Random) -> list[dict]:
    rows = []
    for user in [*USERS, *[f"t{number}" for number in range(240)]]:
        row = {name: int(rng.random() < 0.2) for name in spec.FEATURES}
        row |= {"user_type": rng.choice([1, 3, 9]), "pf": rng.choice([0, 0, 1, 4])}
        if rng.random() < 1 / 3:
            row = dict.fromkeys(row, 1)
        row["transferencias"] = 7
        if rng.random() < 0.05:
            row[rng.choice(spec.FEATURES)] = None
        labels = ["1"] * (2 + 3 * (row["pf"] or 0)) + ["0"] * 20
        label = rng.choice([*labels, " 1 ", "0 ", "\t1", "1.0", "-1", "si", "", None])
        rows.append(
            {**row, "user_id": user, "query_date": "2023-01-01", "label": label}
        )
    return rows


def _make_metrics(rng: random.Random) -> list:
    return [
        rng.choice([None, math.nan, 0.53125, 0.59375, rng.random()]) for _ in range(4)
    ]


def _make_registry(rng: random.Random) -> list[tuple]:
    runs = [
        *MODELS.items(),
        ("2024-04-01", "loses-the-tie"),
        ("2024-05-01", MODELS["2024-05-01"]),
    ]
    return _with_duplicates(rng, [(*run, *_make_metrics(rng)) for run in runs])


def _make_trees(rng: random.Random) -> list[tuple]:
    models = [name for name in MODELS.values() if name != "without-trees"] + [
        "loses-the-tie"
    ]
    tree_specs = [(model, depth) for model in models for depth in (0, 1, 4, 6)]
    return [
        (n, model, make_random_tree(rng, depth))
        for n, (model, depth) in enumerate(tree_specs)
    ]


def _make_evaluations(rng: random.Random) -> list[tuple]:
    models = [*list(MODELS.values())[1:], "never-registered"]
    rows = [
        (rng.choice(models), rng.choice(WEEKS), *_make_metrics(rng), 1, 2, 3, 4)
        for _ in range(40)
    ]
    return _with_duplicates(rng, rows)


def _make_triggers() -> list[tuple]:
    dates = [
        None,
        "2024-02-29",
        "2024-04-01",
        "2024-04-02",
        "0000-01-01",
        "２０２４-05-06",
        *WEEKS,
    ]
    triggers = [
        (job, day)
        for job in ("train", "score", "evaluate", "Score", "")
        for day in dates
    ]
    return [
        (n, job, datetime(2024, 5, 2, 0, 0), day)
        for n, (job, day) in enumerate(triggers)
    ]
