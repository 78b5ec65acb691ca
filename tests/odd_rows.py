"""Small tables full of edge cases. All rows, broken texts included, are made up for the tests."""

import json
from random import Random

from tests.building import TARGET_PATH, utc_datetime, make_log

# 2019-05-18 00:00:00 UTC, the timestamp from which the predefined queries replay.
MIDNIGHT = 1_558_137_600

EDGE_CASE_URIS = [
    None,
    "",
    "?id=1",
    "#?id=1",
    TARGET_PATH,
    f"{TARGET_PATH}?",
    f"{TARGET_PATH}?id",
    f"{TARGET_PATH}?id=",
    f"{TARGET_PATH}?id&id=2",
    f"{TARGET_PATH}?id=007",
    f"{TARGET_PATH}?id=%2B7",
    f"{TARGET_PATH}?id=+7",
    f"{TARGET_PATH}?id=7%0A",
    f"{TARGET_PATH}?id=\N{ARABIC-INDIC DIGIT SEVEN}",
    f"{TARGET_PATH}?id=-2147483648",
    f"{TARGET_PATH}?id=2147483648",
    f"{TARGET_PATH}?id=1=2",
    f"{TARGET_PATH}?==id=3",
    f"{TARGET_PATH}?%69%64=4&id=5",
    f"{TARGET_PATH}?ID=6&xid=7&idx=8",
    f"{TARGET_PATH}?a=1;id=2#id=3",
    f"{TARGET_PATH}?q=a b{{?&page=2&id=1",
    f"{TARGET_PATH}?%zz=1&id=%zz",
    f"{TARGET_PATH}?id=%-1",
    f"{TARGET_PATH}?t=caf%C3%A9+%FF&t=2&id=2",
    f"{TARGET_PATH}#?id=1",
    f"{TARGET_PATH}/?id=1",
    f"{TARGET_PATH}%?id=1",
    f"http://host.example{TARGET_PATH}?id=1",
    "/Analysis/PATH?id=1",
    "/a%6Ealysis%2Fpath?id=2",
    "/a+b%20c?a+b=9&a%20b=8",
    "/%C3%89t%C3%A9?id=3",
    "/\N{GRINNING FACE}?\N{GRINNING FACE}=1",
]
EDGE_CASE_TIMES = [
    None,
    None,
    "0",
    "-5",
    "-",
    "",
    " 5",
    "1.5",
    "+0000000000060",
    "1558137600000",
]
USERS = [None, "null", "", "Bot", "bot", "a,b", "(x)", "é", "é", "～", "\U0001f600"]


def _generate_log(rng: Random, now: int) -> dict | None:
    if rng.random() < 0.03:
        return rng.choice([None, {"contents": None}, {"contents": {}}])
    valid_uri = f"{TARGET_PATH}?id={rng.choice([1, 1, 1, 1, 2, 3, 4, -5])}"
    event_time = now + rng.choice([0, 0, 0, 0, -1, -3, -20, -70, -400, 30])
    return make_log(
        rng.choice(EDGE_CASE_URIS) if rng.random() < 0.35 else valid_uri,
        rng.choice(EDGE_CASE_TIMES) if rng.random() < 0.12 else event_time,
        client_ip=rng.choice(
            [None, "", "10.0.0.1", "10.0.0.1", "10.0.0.2", "10.0.0.02"]
        ),
        status=rng.choice([None, "200", "200", "404", "503", "5000", "50x", "500\n"]),
        **({"URI": valid_uri} if rng.random() < 0.1 else {}),
    )


def _group(rng: Random, now: int) -> dict | None:
    if rng.random() < 0.1:
        return rng.choice([None, {"source_host": "idle", "logs": None}])
    logs = [_generate_log(rng, now) for _ in range(rng.randrange(9))]
    return {"source_host": rng.choice([None, "web", "WEB", ""]), "logs": logs}


def log_batches(seed: int = 1, count: int = 120) -> list[dict]:
    """Generate batches in arrival order, with a lagging shard, idle gaps and modified redeliveries."""
    rng, rows, now = Random(seed), [], MIDNIGHT - 600
    idle_gaps = {count // 2: 300, count * 2 // 3: 1800, count * 5 // 6: 9000}
    for i in range(count):
        now += idle_gaps.get(i, rng.choice([0, 0, 5, 20, 60]))
        shard = rng.choice([0, 0, 1, 2, 7] if i > count // 2 else [0, 0, 1, 2])
        ingest_time = now - 150 * (shard == 2)
        groups = [_group(rng, ingest_time) for _ in range(rng.randrange(4))]
        row = {
            "batch_id": i**3 - 1000,
            "shard": shard,
            "cursor_pos": i * 10,
            "ingest_time": utc_datetime(ingest_time + rng.choice([0, 0.25, 0.999999])),
            "log_groups": None if rng.random() < 0.03 else groups,
        }
        if rows and rng.random() < 0.12:
            original = rng.choice(rows)
            row |= {"shard": original["shard"], "cursor_pos": original["cursor_pos"]}
        rows.append(row)
    return rows


def page_edits(seed: int = 1, count: int = 300) -> list[dict]:
    """Generate edits in arrival order, with duplicates, reused IDs, invalid parents and extreme sizes."""
    rng, rows, now = Random(seed), [], MIDNIGHT - 120
    for i in range(count):
        now += 7200 if i == count * 2 // 3 else rng.choice([0.5, 0.5, 1, 3])
        edit_id = rng.choice(rows)["edit_id"] if rows and rng.random() < 0.1 else i * 2
        delay = rng.choice([None, 0, 0, 1, -4, 30, 200])
        parent_offset = rng.choice([None, 2, 2, 2, 2, 2, 4, 60, 1, 0, -2])
        row = {
            "edit_id": edit_id,
            "parent_id": None if parent_offset is None else edit_id - parent_offset,
            "received_at": utc_datetime(now),
            "edit_time": None if delay is None else utc_datetime(int(now) - delay),
            "user_name": rng.choice(USERS + ["Bot"] * 5 + ["Zed", "Yan"]),
            "title": rng.choice([None, "", "Page", "page", "Talk:Page"]),
            "byte_diff": rng.choice([None, 0, 5, -5, 70, 2**31 - 1, -(2**31)]),
            "summary": rng.choice([None, "", "fix typo", "update links " * 300]),
            "is_minor": rng.choice([None, True, False]),
            "is_bot": rng.choice([None, True, False]),
        }
        rows += [row] * rng.choice([1, 1, 1, 1, 2])
    return rows


def _generate_malformed_json(valid: str) -> list[str | None]:
    wrapped = [
        f"[{valid}]",
        f"{valid}{valid}",
        f"{valid},{valid}",
        f"{valid}]",
        f"{valid} x",
        f"x{valid}",
    ]
    corrupted = [
        valid[:-1],
        valid[:-1] + ",}",
        valid.replace('"', "'"),
        valid.replace(":", ":\x00", 1),
    ]
    return [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "{}",
        f" \t{valid}\r\n",
        *wrapped,
        *corrupted,
    ]


def _generate_json_variants(valid: dict, **field_values: list) -> list[str | None]:
    """Return compact and spaced JSON of ``valid`` with each field omitted or changed, plus malformed JSON."""
    objects = [
        valid,
        valid,
        dict(reversed(valid.items())),
        valid | {"extra": [{"deep": None}]},
    ]
    for field, values in field_values.items():
        objects.append({key: value for key, value in valid.items() if key != field})
        objects.append(
            {
                key.upper() if key == field else key: value
                for key, value in valid.items()
            }
        )
        objects += [
            valid | {field: value} for value in [None, True, [], {"a": 1}, *values]
        ]
    compact = [
        json.dumps(obj, separators=(",", ":"), ensure_ascii=False) for obj in objects
    ]
    return [*compact, *map(json.dumps, objects), *_generate_malformed_json(compact[0])]


def index_documents() -> list[dict]:
    """Generate valid documents, differently formatted duplicates, type mismatches and malformed JSON."""
    bodies = _generate_json_variants(
        {"path": TARGET_PATH, "count": "2", "key": "1", "timestamp": "1000"},
        path=[7, "", "/Analysis/PATH", '/é"\\\n'],
        count=[2, "+02", "-3", "2.0", " 2", "2147483647", "2147483648"],
        key=[1, "01", "9", "", "1\n"],
        timestamp=[1000, "0", "9223372036854775807", "9223372036854775808"],
    )
    return [
        {
            "doc_id": f"{'aB'[i % 2]}{i}",
            "indexed_at": utc_datetime(-(i // 3)),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]


def edit_feed() -> list[dict]:
    """Generate feed lines covering missing or invalid fields and malformed JSON."""
    payloads = _generate_json_variants(
        {"timestamp": 1_558_137_600_123, "title": "Page", "user": "u", "byteDiff": -3},
        user=[7, *USERS, ' "quoted"\n'],
        byteDiff=["3", 3.0, 1e22, 0, 2**31 - 1, 2**31, -(2**31), 10**30],
        timestamp=["5", 5.0, 0, 1, -1, 10**13 - 1, 10**13],
        title=[7],
    )
    return [
        {"line_id": i, "received_at": utc_datetime(i), "payload": payload}
        for i, payload in enumerate(payloads)
    ]


def topic_messages() -> list[dict]:
    """Generate valid topic messages with edge-case user names, followed by malformed messages."""
    valid = [f"({user},{i - 4})" for i, user in enumerate([*USERS[1:], "a\nb", "Bot"])]
    valid += ["(,+007)", "(big,-9223372036854775808)", "((a,1),2)"]
    invalid = [
        None,
        "",
        "()",
        "(,)",
        "(5)",
        "(a,5",
        "a,5)",
        " (a,5)",
        "(a,5)\n",
        "(a, 5)",
    ]
    invalid += ["(a,5.0)", "(a,5,)", "(a,5))", "(a,9223372036854775808)"]
    return [
        {"msg_offset": offset, "appended_at": utc_datetime(offset), "message": message}
        for offset, message in enumerate(valid + invalid)
    ]


def _generate_events() -> list[dict]:
    rng = Random(1)
    # The last timestamp's wall-clock time falls in a DST gap in the test session's time zone.
    timestamps = [
        None,
        utc_datetime(-0.5),
        utc_datetime(0),
        utc_datetime(3599.999999),
        utc_datetime(3600),
        utc_datetime(1_552_185_000),
    ]
    values = [None, None, 0.5, 1.25, -2.0] * 4 + [
        float("nan"),
        float("inf"),
        float("-inf"),
    ]
    return [
        {
            "event_id": i // 2,
            "ts": rng.choice(timestamps),
            "event_type": rng.choice([None, "", "view", "View"]),
            "value": rng.choice(values),
        }
        for i in range(60)
    ]


def generate_tables() -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    checkpoints = [
        ("log-analysis", 0, 405),
        ("log-analysis", 1, None),
        ("log-analysis", 2, 10**9),
        ("log-analysis", 5, 3),
        ("Log-Analysis", 0, 900),
        ("Log-Analysis", 7, 800),
        ("", 0, 405),
        ("only idle shards", 5, None),
    ]
    jobs = [
        (TARGET_PATH, None),
        (TARGET_PATH, "id"),
        (TARGET_PATH.upper(), "page"),
        (TARGET_PATH, "ID"),
        (None, "id"),
    ]
    jobs += [
        ("", None),
        (TARGET_PATH, ""),
        ("/a+b c", "a b"),
        ("/éTÉ", None),
        ("/it's", "${x}"),
    ]
    return {
        "log_batches": Random(2).sample(log_batches(), k=len(log_batches())),
        "log_shards": [
            {"shard": shard, "shard_state": state, "created_at": utc_datetime(0)}
            for shard, state in [
                (2, "readonly"),
                (0, "readwrite"),
                (5, "readonly"),
                (1, ""),
            ]
        ],
        "consumer_checkpoints": [
            {
                "consumer_group": group,
                "shard": shard,
                "cursor_pos": cursor,
                "updated_at": utc_datetime(0),
            }
            for group, shard, cursor in checkpoints
        ],
        "job_args": [
            {"job_id": job_id, "path_arg": path, "key_arg": key}
            for job_id, (path, key) in enumerate(jobs)
        ],
        "index_documents": index_documents(),
        "page_edits": page_edits()[::-1],
        "edit_feed": edit_feed(),
        "topic_messages": topic_messages(),
        "events": _generate_events(),
        "pages": [
            {"page_id": page_id, "url": url}
            for page_id, url in enumerate(EDGE_CASE_URIS)
        ],
    }
