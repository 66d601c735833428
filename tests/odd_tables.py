"""Small, skewed input tables covering data quality edge cases. Hot keys hold a third of the rows.

All data, including the malformed JSON, is synthetic.
"""

import json
from datetime import UTC, datetime, timedelta
from random import Random

from postflow.operators.cleaning import PLACEHOLDERS
from postflow.schema import EVENT_FIELDS
from tests.samples import make_envelope

TAGS = [
    "cats",
    " Cats ",
    "DOGS",
    "éclair",
    "Éclair",
    "two words",
    "",
    " ",
    "🌿",
    "￮",
    "\tx",
]
MANY_TAGS = [f"tag{i}" for i in range(40)]
FOLLOWER_COUNTS = [
    "0",
    "532",
    "1.5k",
    "3M",
    "25K",
    " 7k ",
    "-5k",
    "k",
    "1.2345k",
    "3000M",
    "1,200",
    "",
]
FIELD_VALUES = {
    "category": ["travel"] * 5 + ["food"] * 3 + ["Travel", " food", "", "🌿", "￮"],
    "index": [1, 1, 1, 2, 3, -4, 2**31 - 1, 2**31, -(2**63), 2**63 - 1],
    "title": [
        "Café",
        "",
        "no title data available",
        'a "quote" \\ and\nbreak',
        "{}",
        "[1]",
    ],
    "description": [
        "plain",
        "",
        "No description available yet",
        "🧵" * 3000,
        "User Info Error",
    ],
    "follower_count": [*FOLLOWER_COUNTS, str(2**63 - 1), str(2**63)],
    "is_image_or_video": ["image", "image", "video", "video", "Video", "story", ""],
    "downloaded": [0, 0, 0, 1, 5, 2**40],
    "save_location": ["/data", ""],
}

ARCHIVE_START = datetime(2023, 11, 20, tzinfo=UTC)
TOPIC_START = datetime(2024, 12, 31, 12, tzinfo=UTC)
# Period boundaries and the bounds used by the plans' default parameters.
BOUNDARY_TIMESTAMPS = [
    datetime(2024, 1, 1, tzinfo=UTC),
    datetime(2024, 3, 1, tzinfo=UTC),
    datetime(2024, 6, 1, tzinfo=UTC),
    datetime(2024, 7, 1, 10, tzinfo=UTC),
    datetime(2024, 10, 1, tzinfo=UTC),
    datetime(2024, 11, 25, tzinfo=UTC),
]
ONE_MICROSECOND = timedelta(microseconds=1)


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    next_offsets = {0: 0, 1: 50, 2: 2**40, 3: 7, 4: 1000}

    def generate_event(timestamp: datetime, partitions: list[int]) -> dict:
        partition = rng.choice(partitions)
        next_offsets[partition] += rng.choice([1] * 20 + [2, 3, 64, 130])
        return _generate_post(rng) | make_envelope(
            next_offsets[partition], timestamp, partition
        )

    # Partition 3 is only in the archive, and partition 4 only on the topic.
    historical_events = [
        generate_event(ts, [0, 0, 1, 2, 3])
        for ts in _sort_with_jitter(rng, _generate_archive_times(rng))
    ]
    topic_events = [
        generate_event(ts, [0, 0, 1, 2, 4])
        for ts in _sort_with_jitter(rng, _generate_topic_times(rng))
    ]
    for events in (historical_events, topic_events):
        for i in range(1, len(events), 7):
            events[i] |= _select_event_fields(events[i - 1])
    archived_events = historical_events + [
        row for row in topic_events[:90:2] if row["src_partition"] != 4
    ]
    archived_events += (
        rng.choices(archived_events, k=30) + [historical_events[100]] * 60
    )
    rng.shuffle(archived_events)
    return {
        "post_events": archived_events,
        "post_log": [_make_log_record(rng, row) for row in topic_events],
        "post_requests": [
            _make_request(rng, n, row)
            for n, row in enumerate(topic_events + topic_events[:80])
        ],
        "archive_objects": _documents(rng, historical_events[-150:]),
        "source_posts": _generate_source_rows(rng),
        "erasure_requests": _make_erasure_requests(),
    }


def _generate_post(rng: Random) -> dict:
    def sample_skewed_key(prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"

    tags = rng.choices(TAGS, k=rng.randrange(1, 7))
    if rng.random() < 0.1:
        tags += [*rng.sample(MANY_TAGS, 30), f"rare{rng.random()}"]
    fields = {name: rng.choice(values) for name, values in FIELD_VALUES.items()} | {
        "unique_id": rng.choice(
            [sample_skewed_key("post-", 400)] * 30 + ["POST-0", "", "a/b é"]
        ),
        "poster_name": rng.choice(
            [sample_skewed_key("user ", 25)] * 20 + ["User 0", "", "🌿", "￮"]
        ),
        "image_src": rng.choice(
            [sample_skewed_key("https://img.example.com/", 900)] * 20 + [""]
        ),
        "tag_list": ",".join(tags),
    }
    for name in fields:
        if name in PLACEHOLDERS and rng.random() < 0.1:
            fields[name] = rng.choice(PLACEHOLDERS[name])
        if name != "unique_id" and rng.random() < 0.03:
            fields[name] = None
    return _select_event_fields(fields)


def _select_event_fields(row: dict) -> dict:
    return {name: row[name] for name in EVENT_FIELDS}


def _generate_archive_times(rng: Random) -> list[datetime]:
    days = [day for day in range(400) if not 250 < day < 290]
    timestamps = [
        ARCHIVE_START + timedelta(rng.choice(days), hours=n % 24) for n in range(500)
    ]
    return timestamps + [
        boundary + rng.choice([-1, 0, 0, 1]) * ONE_MICROSECOND
        for boundary in BOUNDARY_TIMESTAMPS * 30
    ]


def _generate_topic_times(rng: Random) -> list[datetime]:
    deltas = [timedelta(minutes=5 * rng.randrange(280)) for _ in range(400)]
    return [
        TOPIC_START + delta + rng.choice([-1, 0, 0, 0, 1]) * ONE_MICROSECOND
        for delta in deltas
    ]


def _sort_with_jitter(rng: Random, timestamps: list[datetime]) -> list[datetime]:
    delays = [0] * 12 + [9, 61, 300, 3000]
    return sorted(timestamps, key=lambda ts: ts + timedelta(minutes=rng.choice(delays)))


def _random_json_body(rng: Random, row: dict) -> str:
    fields = _select_event_fields(row)
    base_json = json.dumps(fields)
    field_name = rng.choice(EVENT_FIELDS)
    edge_case_value = rng.choice(
        [None, True, 12, -7.9, "7", "+7", " 7", "7.0", ["a"], {"a": 1}]
    )
    edge_cases = [
        json.dumps(fields, indent=4, ensure_ascii=False),
        json.dumps(fields, sort_keys=True, separators=(",", ":")),
        json.dumps(fields | {"extra": {"unique_id": [1, None]}, "Title": 1.5}),
        json.dumps(fields | {field_name: edge_case_value}),
        json.dumps(fields | {"index": edge_case_value}),
        json.dumps({key: value for key, value in fields.items() if key != field_name}),
        rng.choice(
            [
                base_json[:-1],
                base_json[:40],
                f"{base_json} x",
                base_json * 2,
                f"[{base_json}]",
                "",
                "null",
            ]
        ),
        base_json[:-1] + rng.choice([', "title": "b"}', ', "x": {"a": 1, "a": 2}}']),
    ]
    return base_json if rng.random() < 0.6 else rng.choice(edge_cases)


def _make_log_record(rng: Random, row: dict) -> dict:
    invalid_utf8 = (
        json.dumps(_select_event_fields(row) | {"title": "?"})
        .encode()
        .replace(b"?", b"\xff")
    )
    payload = rng.choice(
        [_random_json_body(rng, row).encode()] * 40 + [None, invalid_utf8]
    )
    return {**row, "topic": "posts", "payload": payload}


def _make_request(rng: Random, request_id: int, row: dict) -> dict:
    ingestion_lag = timedelta(seconds=rng.choice([0, 0, 1, 60, 300, 300, 301, -1]))
    body = None if rng.random() < 0.02 else _random_json_body(rng, row)
    return {
        "request_id": request_id,
        "received_at": row["ingested_at"] - ingestion_lag,
        "body": body,
    }


def _documents(rng: Random, rows: list[dict]) -> list[dict]:
    documents_by_key = {}
    for i, row in enumerate(rows):
        key = rng.choice([f"events/event-{row['unique_id']}.json"] * 2 + [f"copy-{i}"])
        documents_by_key[key] = {
            "modified_at": row["ingested_at"],
            "body": _random_json_body(rng, row),
        }
    return [
        {"object_key": key, **document} for key, document in documents_by_key.items()
    ]


def _generate_source_rows(rng: Random) -> list[dict]:
    rows = [_generate_post(rng) for _ in range(300)]
    return rows + rows[:20] + [rows[0]] * 100 + [dict.fromkeys(EVENT_FIELDS)] * 2


def _make_erasure_requests() -> list[dict]:
    requests = [("user 0", BOUNDARY_TIMESTAMPS[0]), ("user 0", BOUNDARY_TIMESTAMPS[1])]
    names = [
        "user 3",
        "🌿",
        "",
        None,
        " user 4",
        "nobody",
        *PLACEHOLDERS["poster_name"],
    ]
    requests += [(name, TOPIC_START + timedelta(hours=12)) for name in names]
    return [
        {"erasure_id": erasure_id, "poster_name": name, "requested_at": requested_at}
        for erasure_id, (name, requested_at) in enumerate(requests)
    ]
