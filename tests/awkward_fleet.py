"""Generate a small fleet dense in edge cases: ties, duplicates, boundary values, clock skew and malformed text.

All data, including the corrupted probe output, is synthetic.
"""

import itertools
import json
import math
import random
from collections.abc import Iterator

DAY = 86_400
HOSTS = (1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8)

# Message intervals and delivery delays in seconds, chosen at, just below and just above each threshold.
STEPS = (
    0,
    0,
    0.000001,
    0.5,
    3,
    3,
    20,
    20,
    20,
    30,
    30,
    59.999999,
    60,
    60.000001,
    90,
    300,
    600,
    600.000001,
    900,
    1800,
)
DELAYS = (
    *[1] * 14,
    0,
    300,
    599,
    600,
    601,
    -300,
    -301,
    -600,
    -601,
    7_200,
    DAY,
    30 * 3_600,
)
SESSION_STARTS = (
    0,
    DAY - 400,
    2 * DAY - 90,
    2 * DAY + 3_000,
    3 * DAY - 600,
    3 * DAY + 40_000,
)
PRE_EPOCH_OFFSET_S = -1_743_120_100

VALUES = (
    -40,
    -3.5,
    -0.04,
    0,
    0.15,
    4.9,
    5,
    6.5,
    7.5,
    9.99,
    10,
    20,
    30,
    40,
    45,
    49.99,
    50,
    60,
    69.95,
    70,
    75,
    80,
    85,
    90,
    91,
    95,
    127,
)
METRICS = (
    "cpu",
    "cpu",
    "cpu",
    "temperature",
    "temperature",
    "memory",
    "disk_free",
    "battery",
    "battery_pack",
    "volume",
)
STATES = (*["discharging"] * 8, "charging", "Discharging", "muted", "unmuted", None)

SPINNER = "\r-\r  \r"
PAYLOADS = {
    "mpstat": [
        "Linux\n10:00 all 6.50 93.50\n",
        "a 1,5\nb\t20.00 \nc 1.0",
        "x 50.0\r\n",
        "x 92.5\x00",
        "x 103.5",
        "x 1.0  ",
        "7.5",
    ],
    "df": [
        "Size Use%\n /dev/a 9G 8G 1.5G 91% /\n",
        "df: /x: gone\n/dev/a 1 1 1 5% /",
        "/a\t1 2 3 90% /",
        "/a 1 2 3 - /",
        "/a 1 2 3 99999999999%",
    ],
    "sensors": [
        "chip\n  temp1_input: 69.990\n",
        " temp10_input: 5.0\n temp1_input: N/A\n\ttemp1_input: -3.750",
        " temp1_input: +90.0",
        "temp1_input: 45.0",
    ],
    "meminfo": [
        "MemTotal: 1000 kB\nMemFree: 100 kB\nBuffers: 50 kB\nCached: 50 kB\nSwapCached: 9 kB\nSwapTotal: 0 kB\n",
        "Cached: 35\n MemTotal: 7\nMemTotal: 200\nMemTotal: x\nMemTotal: 99999999999999999999\n"
        "SwapFree: 30\nSwapTotal: 20",
        "SwapTotal:\t10 kB\nSwapFree: 3kB\nMemTotal:5",
    ],
    "acpi": [
        "Battery 0: Discharging, 80%, 01:30:59 remaining\nBattery 1: Unknown, 55%\n",
        "Battery 0: Discharging, 9%, rate unknown\n\nBattery 7: Charging, 0%, 2:05 to go",
        "Battery 0: Full, 100%, 00:00:01",
        "Battery 0: Not charging, 0%\n",
        "\n",
    ],
    "upower": [
        "state: Unknown\npercentage: 4%\nAdapter 0: off-line",
        "\tpercentage:\t95%\n state: unknown\nAdapter on-line",
        "state: discharging\npercentage: 20%",
        "state:\nstate: x\npercentage: 1%",
        "state: x\npercentage: 4.5%",
    ],
    "sysfs": [
        "20\nDischarging\n",
        " -1 \r\n Not Charging \r\nmore",
        "81\nFull",
        "0\n \n",
        "+5\nFull",
    ],
    "vpn": [
        "Status: Connected\n",
        SPINNER * 2 + "Status: Connected",
        "Status: Disconnected",
        "A new version /\nStatus: Connected",
        "A new version /",
        "No /run/socket",
        "\r-\r\\\r",
    ],
    "amixer": [
        "Left: [45%] [-35.75dB] [on]\nRight: [9%] [off]",
        "[3%] [1dB] [on] [050%] [off]",
        "[0%] [0.00dB] [on]",
        "[120%] [on]",
    ],
    "pactl": ["left: 49% right: 50%\nMute: no", "1234%\nMute: yes", "Mute: yes"],
    "brightness": ["120\n", " 120", "0"],
    "power_profile": ["balanced\n", "\tbalanced", "performance", "power-saver\r\n"],
    "layout": ["de", "de", "us\n", " "],
    "profile_list": ["performance:\n* balanced:\n power-saver:", "Balanced", " "],
    "ip_route": [
        "default via 10.0.0.1 dev eth0\n",
        "default dev tun0\ndefault via 10.0.0.1 dev eth0 up",
        "default via x",
        "10.0.0.0/8",
    ],
    "workspaces": [
        "[]",
        '[{"num":1},{"num":2},{"num":4}]',
        '[{"num":"1"},3,null,[{"num":1}],{"num":2}]',
        '[{"num":1.5},{"num":true}]',
        '{"num":1}',
        "[] []",
        json.dumps([{"num": n} for n in range(-1, 22)]),
    ],
    "MPSTAT": ["x 1.0"],
    "": ["x"],
}

WM_LINES = (
    "set $mod Mod4",
    "set $mod Mod1 ",
    "set $a $b/x",
    "set $b $c$c $z",
    '\tset  $c\t"é"',
    "set $c $a",
    "set $d",
    "set $mod $1\\",
    "bindsym $mod+a exec --no-startup-id  edit --new-window=1",
    "bindsym --release A+$mod exec exec x",
    "bindsym $mod+a kill",
    "bindsym $mode_x+b \tmove ---x a--b",
    "bindsym Mod1+c",
    "bindsym\tq quit",
    "bindsym --flag",
    "bindsymx y z",
    "  bindsym q up\r",
    "bindsym q down",
    "bindsym",
    "# bindsym w x",
    "",
    'mode "resize" {',
    ' mode "" {',
    'mode  "loose" {',
    "}",
    " } ",
    'assign [class="a b]" tiling] 3',
    'for_window\t[title="" x=a=b] focus ',
    "for_window [ class=a] x",
    "for_window [class=a]",
    'assign [class="a"b] x',
    "assign[class=a] x",
    "assign [a=] x",
    "assign [a]→ [b] 2",
    'for_window [class="(?i)term" tiling] float',
    'assign [title="^$" instance=x] 2',
    'assign [class="(Web"] 3',
)
BAR_LINES = (
    "[cpu]",
    "[cpu]",
    "[temperature]",
    "[memory]",
    "[CPU]",
    "[]",
    "[a=b]",
    " [disk_free]",
    "[volume]\r",
    "[",
    "",
    "label=A ",
    "label=",
    "label==é",
    "#label=no",
    " label=no",
    "command=x y",
    "instance=/",
    "interval=20",
    "interval=persist",
    "interval=5 ",
    "interval=99999999999",
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "readings": _generate_feed(rng, "seq", 40, lambda: _random_reading(rng)),
        "counters": _generate_feed(rng, "seq", 10, _generate_counters(rng).__next__),
        "captures": _generate_feed(rng, "seq", 50, _generate_captures(rng).__next__),
        "window_trees": _generate_feed(
            rng, "tree_id", 3, lambda: {"payload": _random_tree_json(rng)}
        ),
        "key_presses": _generate_feed(
            rng, "seq", 25, _generate_key_presses(rng).__next__
        ),
        "hosts": [_random_host(rng, host) for host in (1, 2, 3, 4, 5, 6, 7, 9)],
        "config_files": [_random_config_file(rng) for _ in range(70)],
        "host_settings": [_random_setting(rng) for _ in range(60)],
        "window_rules": [
            {"class_pattern": "(?i)term", "action": "assign 1"},
            {"class_pattern": "^Web$", "title_pattern": "é|^$", "action": "assign 2 "},
            {"class_pattern": "(Web", "action": "assign 3"},
            {
                "instance_pattern": "",
                "role_pattern": "pop-?up",
                "action": "assign root",
            },
            {"action": "border"},
            {"action": "border"},
        ],
        "metric_bands": [_random_band(rng) for _ in range(14)],
    }


def _generate_feed(
    rng: random.Random, id_column: str, session_length: int, make_fields
) -> list[dict]:
    rows = []
    for host, start in [
        *itertools.product(HOSTS, SESSION_STARTS),
        (2, PRE_EPOCH_OFFSET_S),
    ]:
        if host == 7 and start > DAY:
            continue
        for ts in itertools.accumulate(
            rng.choices(STEPS[: rng.choice((9, 15, 20))], k=session_length),
            initial=start,
        ):
            received_at = (
                max(math.floor(ts) + rng.choice(DELAYS), 0)
                if start >= 0
                else rng.choice((DAY, 2 * DAY))
            )
            rows.append(
                {"host": host, "ts": ts, "received_at": received_at, **make_fields()}
            )
    rng.shuffle(rows)
    rows = [{id_column: row_id, **row} for row_id, row in enumerate(rows)]
    duplicates = rng.choices(rows, k=len(rows) // 10) + rows[:1] * 40
    return sorted(
        rows + duplicates, key=lambda row: (row["received_at"], row[id_column])
    )


def _random_reading(rng: random.Random) -> dict:
    return {
        "metric": rng.choice(METRICS * 4 + ("CPU", "", "a/b é")),
        "value": rng.choice(VALUES * 2 + (None, math.nan, math.inf, -math.inf)),
        "state": rng.choice(STATES),
    }


def _generate_counters(rng: random.Random) -> Iterator[dict]:
    for step in itertools.count():
        rx, tx = (
            rng.choice([step // 2 * increment] * 12 + [0, None])
            for increment in (3 << 20, 1536)
        )
        yield {
            "iface": rng.choice(("eth0", "eth0", "eth0", "ETH0", "lo")),
            "rx_bytes": rx,
            "tx_bytes": tx,
        }


def _generate_key_presses(rng: random.Random) -> Iterator[dict]:
    actions = (
        "volume_up",
        "volume_down",
        "volume_mute",
        "brightness_up",
        "brightness_down",
        "Volume_up",
        None,
    )
    while True:
        yield from [{"action": rng.choice(actions)}] * rng.choice((1, 1, 2, 7, 60))


def _generate_captures(rng: random.Random) -> Iterator[dict]:
    for step in itertools.count():
        source = rng.choice(
            [
                *PAYLOADS,
                *["net_dev"] * 8,
                "vpn",
                "vpn",
                *["weather_coords", "weather_city"] * 2,
            ]
        )
        if source == "net_dev":
            counters = [
                f"{rng.choice((step, step, step, 0)) << 19} 1 0 0 0 0 0 0 {step * 700} 0"
                for _ in range(3)
            ]
            payload = "Inter-|\n  eth0: {}\nlo:{}\n\teth0 :\t{}\n: 1 2\n".format(
                *counters
            )
        elif source.startswith("weather"):
            payload = json.dumps(_random_weather(rng))
        else:
            payload = rng.choice(PAYLOADS[source])
        yield {"source": source, "payload": _maybe_corrupt_text(rng, payload)}


def _maybe_corrupt_text(rng: random.Random, text: str) -> str | None:
    offset = rng.randrange(len(text) + 1)
    with_extra_char = text[:offset] + rng.choice(" \t\r\n:%.-9é٣ \x0b") + text[offset:]
    return rng.choice(
        [
            *[text] * 12,
            None,
            "",
            text[:offset],
            with_extra_char,
            with_extra_char,
            text + " x",
            f" {text}\n",
        ]
    )


def _maybe_corrupt_fields(rng: random.Random, **fields: object) -> dict:
    """Randomly drop fields, set them to null, or change the type of non-string values."""
    corrupted = {
        name: rng.choice(
            [
                *[value] * 30,
                None,
                *([] if isinstance(value, str) else ["7", True, 2.5, [], {}]),
            ]
        )
        for name, value in fields.items()
    }
    return {name: value for name, value in corrupted.items() if rng.random() > 0.04}


def _random_weather(rng: random.Random) -> dict:
    midnight = 1_743_120_000
    temperature = rng.choice((-12, -11.9, -0.5, 0, 8.25, 35.9, 36, 1e12))
    conditions = [
        _maybe_corrupt_fields(
            rng,
            main=rng.choice(
                ("Clouds", "Clear", "Rain", "Snow", "Thunderstorm", "rain")
            ),
            description="é",
        )
    ]
    start = midnight + rng.choice(SESSION_STARTS)
    alert = _maybe_corrupt_fields(
        rng,
        event=rng.choice(("Gale", "")),
        start=start,
        end=start + rng.choice((-1, 0, 23, 600, 400 * DAY)),
    )
    current = _maybe_corrupt_fields(
        rng,
        dt=rng.choice((10, 15, 20)),
        sunrise=10,
        sunset=20,
        feels_like=temperature,
        weather=conditions,
    )
    wind = _maybe_corrupt_fields(
        rng,
        speed=rng.choice((0, 5, 7.7)),
        deg=rng.choice((0, 22.4, 22.5, 359, 360, -10, 725)),
    )
    return _maybe_corrupt_fields(
        rng,
        current=current,
        alerts=[alert, {}],
        weather=conditions,
        main=_maybe_corrupt_fields(rng, temp=temperature),
        wind=wind,
    )


def _random_tree_json(rng: random.Random) -> str | None:
    root = _random_node(rng, levels=4)
    for _ in range(rng.choice((0,) * 30 + (40,))):
        root = {"nodes": [root]}
    return _maybe_corrupt_text(rng, json.dumps(root, ensure_ascii=False))


def _random_node(rng: random.Random, levels: int) -> dict:
    n_children = rng.choice((0, 1, 2, 2, 3, 12 if levels == 1 else 2)) if levels else 0
    return _maybe_corrupt_fields(
        rng,
        id=rng.choice((rng.randrange(99), 2**63 - 1, 2**63)),
        type=rng.choice(["con"] * 9 + ["workspace"] * 5 + ["dockarea"]),
        name=rng.choice(["1", "2", "root", "", "é", "é"] * 3 + ["__i3"]),
        window=rng.randrange(12),
        focused=rng.random() < 0.15,
        fullscreen_mode=rng.choice((0, 0, 0, 1, 2)),
        window_properties=_maybe_corrupt_fields(
            rng,
            **{"class": rng.choice(("Term", "TERM", "Web", "É", ""))},
            instance="x",
            window_role="popup",
        ),
        floating_nodes=[{"window": 99, "focused": True}],
        nodes=[
            _random_node(rng, levels - 1) if rng.random() > 0.02 else None
            for _ in range(n_children)
        ],
    )


def _random_host(rng: random.Random, host: int) -> dict:
    time_zones = (
        "Europe/Berlin",
        "Asia/Kathmandu",
        "Australia/Adelaide",
        "PST",
        "+02:00",
        "europe/berlin",
        "EST",
        None,
    )
    program_lists = [
        rng.choice((None, [], *[rng.choices(("a", "b", "B", "c ", None), k=5)] * 6))
        for _ in range(2)
    ]
    return {
        "host": host,
        "site": "north" if host < 5 else rng.choice(("North", "unknown", None)),
        "time_zone": time_zones[(host - 1) % len(time_zones)],
        "model": rng.choice(("slim", "slim", "tower", None)),
        "launcher_prefs": program_lists[0],
        "programs": program_lists[1],
    }


def _random_config_file(rng: random.Random) -> dict:
    kind = rng.choice(("wm", "wm", "bar", "terminal"))
    text = "\n".join(rng.choices(BAR_LINES if kind == "bar" else WM_LINES, k=30))
    saved_at = rng.choice(SESSION_STARTS)
    return {
        "host": rng.choice(HOSTS),
        "kind": kind,
        "saved_at": saved_at,
        "text": _maybe_corrupt_text(rng, text),
    }


def _random_setting(rng: random.Random) -> dict:
    name = rng.choice(
        (
            "iface",
            "unit",
            "unit",
            "dt",
            "cpu_warn",
            "cpu_crit",
            "temp_warn",
            "temp_crit",
            "disk_low",
            "Unit",
        )
    )
    values = {
        "iface": ("eth0", "eth0", "lo"),
        "unit": ("KB", "Mbits", "KByte", "mb"),
    }.get(name, ("0", "0.0", "30", "45.5", " 70", "5."))
    return {
        "host": rng.choice(HOSTS),
        "name": name,
        "precedence": rng.randint(1, 3),
        "value": rng.choice((*values, *values, "", None)),
        "set_at": rng.choice(SESSION_STARTS),
    }


def _random_band(rng: random.Random) -> dict:
    return {
        "metric": rng.choice(("volume", "battery")),
        "scale_name": rng.choice("ab"),
        "band": rng.randint(1, 5),
        "lo": rng.choice((None, 0, 20, 45)),
        "hi": rng.choice((None, 0, 20, 45, 70)),
        "lo_closed": rng.random() < 0.5,
        "hi_closed": rng.random() < 0.5,
    }
