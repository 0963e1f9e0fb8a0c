"""Small synthetic input tables covering the edge cases that the jobs must handle.

The data is skewed: one entity and one IP address account for a third of the rows. It includes
tied timestamps, timestamps exactly on rule boundaries, missing values, duplicate rows, and at
least one instance of each attack signature.
"""

import random

from tests.support.rows import make_delivery, session

MINUTES_PER_DAY = 24 * 60

_RESOURCES = [
    "/home",
    "/HOME",
    "/home ",
    "/wiki",
    "/ledger",
    'a,"b"',
    "größe",
    "x" * 3000,
]
_COORDINATES = [
    (50.0, 10.0),
    (50.1, 10.2),
    (10.0, 179.9),
    (10.0, -179.9),
    (None, 10.0),
    (float("nan"), float("nan")),
]
_CSV_HEADER = (
    "session_id,entity_id,entity_type,timestamp,source_ip,geo_location,lat,lon,resource_accessed,"
    "auth_method,auth_success,session_duration,command_sequence,device_fingerprint"
)
_CSV_LINE_TEMPLATE = "{},ada,user,2025-04-24 08:30:05,192.0.2.1,Testville,1.5,2,/home,token,True,3.5,[],os"


def build(seed=7):
    """Return all input tables as lists of row dictionaries, keyed by table name."""
    rng = random.Random(seed)
    labelled = [
        (row, "normal") for row in _generate_normal_sessions(rng, "s", 360, range(12))
    ]
    labelled += _generate_attacks()
    sessions = [row for row, _ in labelled]
    access_logs = sessions + rng.sample(sessions, 20) + [sessions[5]] * 50
    rng.shuffle(access_logs)
    labels = [
        {"session_id": row["session_id"], "label": label} for row, label in labelled[4:]
    ]
    labels += labels[-30:] + [
        {"session_id": f"gone{n}", "label": "brute_force"} for n in range(9)
    ]
    return {
        "access_logs": access_logs,
        "session_labels": labels,
        "session_feed": _generate_feed(rng, sessions),
        "access_log_lines": _generate_csv_lines(),
        "resource_catalog": [
            {
                "resource_name": name,
                "resource_kind": "api",
                "is_sensitive": "led" in name,
            }
            for name in ("/home", "/wiki", "/ledger", "/sealed", "/unused")
        ],
        "analyst_views": _generate_views(),
    }


def _generate_normal_sessions(rng, prefix, count, days):
    for i in range(count):
        entity_id = "busy" if i % 2 else f"e{rng.randrange(12)}"
        types_by_entity = {
            "busy": ["service_account"],
            "e0": ["edge_device"],
            "e1": ["user", "edge_device"],
        }
        entity_type = rng.choice(types_by_entity.get(entity_id, ["user"]))
        lat, lon = rng.choice(_COORDINATES)
        duration = rng.choice([None, 0.0, 0.5, round(rng.expovariate(0.05), 2)])
        yield session(
            f"{prefix}{rng.randrange(1000):03}_{i}",
            rng.choice(days) * MINUTES_PER_DAY
            + rng.choice([-390, 0, 0, 780])
            + rng.choice([0, 2, 5, 90]),
            entity_id=entity_id,
            entity_type=entity_type,
            source_ip=rng.choice(["192.0.2.1", "192.0.2.1", "2001:db8::1", "", None]),
            geo_location=rng.choice(["Testville", "unknown", None]),
            lat=lat,
            lon=lon,
            resource_accessed=rng.choices(_RESOURCES, [20, 1, 1, 8, 4, 2, 2, 1])[0],
            auth_method=rng.choice(["password", "token"]),
            auth_success=rng.random() < 0.7,
            session_duration=None if entity_type == "edge_device" else duration,
            command_sequence=rng.choice([[], None, ["read", "export"], ["EXPORT"]]),
            device_fingerprint=rng.choice(["os|02:00|tls", "os|02:00|tls", "", None]),
        )


def _generate_attacks():
    failed_auth = {"auth_success": False, "session_duration": 0.1}
    sessions_by_label = {
        "brute_force": [
            session(
                f"guess{n}",
                5 * (n // 2),
                entity_id="e2",
                source_ip="203.0.113.1",
                **failed_auth,
            )
            for n in range(16)
        ],
        "credential_stuffing": [
            session(
                f"spray{n}",
                n / 5,
                entity_id=f"v{n}",
                source_ip="203.0.113.2",
                **failed_auth,
            )
            for n in range(22)
        ],
        "lateral_movement": [
            session(f"sweep{n}", 12 * n, entity_id="e3", resource_accessed=f"tcp/{n}")
            for n in range(8)
        ],
        "exfiltration": [
            session(
                f"leak{n}",
                3 * n * MINUTES_PER_DAY + 720,
                entity_id="e4",
                resource_accessed="/ledger",
            )
            for n in range(4)
        ],
        "insider_drift": [
            session(
                f"drift{n}",
                (2 + 3 * n) * MINUTES_PER_DAY,
                entity_id="busy",
                resource_accessed=f"/n{n}",
            )
            for n in range(4)
        ],
        "impossible_travel": [
            session("jump", 100, entity_id="e3", lat=-50.0, lon=-170.0)
        ],
    }
    return [(row, label) for label, rows in sessions_by_label.items() for row in rows]


def _generate_feed(rng, existing_sessions):
    new_sessions = list(_generate_normal_sessions(rng, "f", 80, [10, 11, 12, 13, 14]))
    new_sessions += [
        session(f"new{n}", 13 * MINUTES_PER_DAY + n, entity_id="newcomer")
        for n in range(3)
    ]
    corrections = [
        {**existing_sessions[10], "session_duration": None},
        {**existing_sessions[11], "entity_id": "e5", "ts": new_sessions[0]["ts"]},
        {**new_sessions[1], "resource_accessed": "/corrected"},
    ]
    feed_rows = new_sessions + corrections + new_sessions[:5] + existing_sessions[20:23]
    return [
        make_delivery(n, 15 * MINUTES_PER_DAY + n // 3, row)
        for n, row in enumerate(feed_rows)
    ]


def _generate_csv_lines():
    # The malformed lines are synthetic and cover every rejection reason.
    lines_by_file = {
        "a.csv": [
            _CSV_HEADER,
            _CSV_LINE_TEMPLATE.format("ok"),
            _CSV_LINE_TEMPLATE.format("ok").replace("/home", "/again"),
            _CSV_LINE_TEMPLATE.format("quoted")
            .replace("/home", '"a,""b"""')
            .replace("[]", "\"['x', 'y']\""),
            _CSV_LINE_TEMPLATE.format("sparse").replace(
                "192.0.2.1,Testville,1.5,2", ",,,"
            ),
            _CSV_LINE_TEMPLATE.format("fraction").replace(":05", ":05.123456"),
            _CSV_LINE_TEMPLATE.format("no_such_day").replace("04-24", "02-30"),
            _CSV_LINE_TEMPLATE.format("exponent").replace("3.5", "1e3"),
            _CSV_LINE_TEMPLATE.format("lower_case").replace("True", "true"),
            _CSV_LINE_TEMPLATE.format("open_quote").replace("/home", '"/home'),
            _CSV_LINE_TEMPLATE.format("too_long") + ",more",
            _CSV_LINE_TEMPLATE.format(""),
            "",
            "# a comment",
            _CSV_HEADER,
        ],
        "b.csv": [
            ",".join(["note", *reversed(_CSV_HEADER.split(","))]),
            ",".join(
                ["hello", *reversed(_CSV_LINE_TEMPLATE.format("reversed").split(","))]
            ),
            ",".join(["hello", *reversed(_CSV_LINE_TEMPLATE.format("ok").split(","))]),
        ],
        "c.csv": [
            _CSV_HEADER.replace("source_ip", "Source_IP"),
            _CSV_LINE_TEMPLATE.format("wrong_header"),
        ],
        "d.csv": [
            _CSV_HEADER.replace("lat,lon,", ""),
            _CSV_LINE_TEMPLATE.format("flat").replace("1.5,2,", ""),
        ],
        "headless.csv": [None, _CSV_LINE_TEMPLATE.format("no_header")],
    }
    lines = [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, texts in lines_by_file.items()
        for line_no, text in enumerate(texts, start=1)
        if text is not None
    ]
    return [{"line_id": line_id, **line} for line_id, line in enumerate(lines)]


def _generate_views():
    all_severities = ["Critical", "High", "Medium", "Low"]
    settings = [
        (10.0, None, all_severities, "Highest risk", None),
        (10.0, "  BRUTE ", all_severities, "Most recent", "guess3"),
        (0.1, "", all_severities, "Entity", "nowhere"),
        (7.3, "e_", ["Critical"], "Entity", None),
        (10.0, ".*", all_severities, "Entity", None),
        (10.0, None, [], "Entity", None),
    ]
    columns = ("budget_pct", "search_text", "severities", "sort_by", "selected_session")
    return [
        {"view_id": view_id, **dict(zip(columns, view))}
        for view_id, view in enumerate(settings)
    ]
