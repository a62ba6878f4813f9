"""Test each probe's job against hand-computed results. All probe output is synthetic."""

import json

import pytest

from deskpulse.plans import battery, devices, network, system, windows
from tests.comparing import collect_rows
from tests.tables import START


@pytest.fixture
def run(spark, tables):
    """Run a job on payloads from a single source."""

    def run_job(job, source, payloads, **options):
        return job(
            spark,
            tables(
                captures=[
                    {"source": source, "payload": payload} for payload in payloads
                ]
            ),
            **options,
        )

    return run_job


@pytest.fixture
def check(run):
    """Assert that each payload produces the expected column values. ``None`` expects nulls and an error."""

    def check_job(job, source, columns, cases, **options):
        rows = collect_rows(run(job, source, cases, **options), f"{columns} error")
        nulls = (None,) * len(columns.split())
        assert [(row[:-1], row[-1] is None) for row in rows] == [
            (case or nulls, bool(case)) for case in cases.values()
        ]

    return check_job


def test_cpu_status(check):
    cases = {
        "header %idle\nall 6.50 93.50\nall 1.0 2.0": ("ok", False, "06%"),
        "all 92.5\r": ("ok", False, "08%"),
        "all 50.00 ": ("warning", False, "50%"),
        "all 20.4": ("warning", False, "80%"),
        "all 20.0": ("critical", True, "80%"),
        "all 100.3": ("ok", False, "00%"),
        "all 93,50": None,
        None: None,
    }
    check(system.cpu_status, "mpstat", "severity urgent full_text", cases)


def test_cpu_status_with_custom_options(check):
    cases = {"all 87.75": ("warning", "12.2%"), "all 80.0": ("critical", "20.0%")}
    check(
        system.cpu_status,
        "mpstat",
        "severity full_text",
        cases,
        warning=10,
        critical=20,
        decimals=1,
    )


def test_memory_status(run):
    meminfo = "Cached: 2000000 kB\nMemTotal: 16000000 kB\nMemFree: 1000000 kB\nBuffers: 200000 kB\nSwapCached: 9 kB\n"
    result_df = run(
        system.memory_status,
        "meminfo",
        [meminfo + "SwapTotal: 0 kB", "SwapTotal: 200\nSwapFree: 19"],
    )
    assert collect_rows(
        result_df, "kind used_pct severity full_text", by="seq kind"
    ) == [
        ("mem", 80.0, "warning", "80%"),
        ("swap", 0.0, "ok", "0%"),
        ("mem", None, None, None),
        ("swap", 90.5, "critical", "90%"),
    ]


@pytest.mark.parametrize(("low_pct", "at_ten_free"), [(10, "ok"), (25, "critical")])
def test_disk_status(check, low_pct, at_ten_free):
    cases = {
        "Size Used\n/dev/a 100G 91G 9.4G 91% /": ("9.4G", 9, "critical"),
        "  /dev/a\t100G 90G 10G 90% /": ("10G", 10, at_ten_free),
        "df: /mnt: stale\n/dev/a 100G 1G 99G 1% /": None,
        "/dev/a 0 0 0 - /": None,
    }
    check(
        system.disk_status, "df", "available free_pct severity", cases, low_pct=low_pct
    )


def test_temperature_status(check):
    cases = {
        "chip\n  temp1_input: 69.990\n  temp1_input: 80.0": (69.9, 4, "ok", "69.9°C"),
        "  temp10_input: 1.0\n  temp1_input: N/A\n  temp1_input: -3.750": (
            -3.7,
            1,
            "ok",
            "-3.7°C",
        ),
        "\ttemp1_input: +90.000": (90.0, 5, "critical", "90.0°C"),
        "temp1_input: 45.0": None,
    }
    check(
        system.temperature_status, "sensors", "celsius band severity full_text", cases
    )


def test_battery_pack_status(check):
    cases = {
        "Battery 0: Discharging, 80%\nBattery 1: Charging, 55%, 01:30:59 left": (
            2,
            67,
            "discharging",
            5400,
            7,
        ),
        "Battery 0: Full, 80%, 00:10:00\nBattery 1: Unknown, 0%": (
            2,
            80,
            "full",
            None,
            9,
        ),
        "Battery 0: Not charging, 0%": (1, 0, "not charging", None, 1),
        "": (0, 100, None, None, 9),
        "Battery 0: Full, 100%\nBattery 1: Fu": None,
    }
    check(
        battery.battery_pack_status,
        "acpi",
        "n_batteries pct state remaining_s band",
        cases,
    )


def test_battery_single_status(check):
    cases = {
        "state: Unknown\npercentage: 4%\nAdapter 0: on-line": (
            "charging",
            1,
            "ok",
            False,
        ),
        "percentage: 4%\n  state:  unknown\nAdapter 0: off-line": (
            "discharging",
            1,
            "critical",
            True,
        ),
        "state: discharging\npercentage: 20%\nAdapter 0: on-line": (
            "discharging",
            2,
            "high",
            False,
        ),
        "state: discharging\npercentage: 20.5%": None,
    }
    check(battery.battery_single_status, "upower", "state band severity urgent", cases)


def test_battery_gauge_status(check):
    cases = {
        "20\nFull": ("full", 1),
        " 21\r\nNot charging ": ("not charging", 2),
        "-1\nx": ("x", 5),
        "20\n": None,
    }
    check(battery.battery_gauge_status, "sysfs", "state band", cases)


def test_vpn_status(run):
    cases = {
        "\r-\r  \r\r-\r  \rStatus: Connected\nProtocol: UDP/4": "connected",
        "A new version is at /get\nStatus: Connected": "connected_update_pending",
        "A new version is at /get": "disconnected",
        "No answer from /run/vpn": "error",
        "Status: Connected ": "disconnected",
        "": "disconnected",
        None: None,
    }
    assert collect_rows(run(devices.vpn_status, "vpn", cases), "state") == list(
        cases.values()
    )


def test_audio_status(check):
    cases = {
        "Mono: 40 [62%] [-12.00dB] [off]": (62, -12.0, 1, "MUTE"),
        "Left: [49%] [on]\nRight: [50%] [off]": (49, None, 2, "49%"),
        "Mono: [62%] [-12.00dB]": None,
    }
    check(devices.audio_status, "amixer", "volume_pct gain_db band full_text", cases)


def test_net_counters_parses_interface_lines(run):
    payload = "Inter-|\n  eth0:5000 9 0 0 0 0 0 0 700 4\n lo: 1 2 3"
    result_df = run(network.net_counters, "net_dev", [payload, "no interfaces"])
    assert collect_rows(
        result_df, "line_no iface rx_bytes tx_bytes", by="seq line_no"
    ) == [
        (2, "eth0", 5000, 700),
        (3, "lo", None, None),
        (0, None, None, None),
    ]


def test_first_free_workspace(check):
    def make_payload(*numbers):
        return json.dumps([{"num": number} for number in numbers])

    cases = {
        make_payload(4, 1, 2): (3,),
        make_payload(-1, 1, "2"): (2,),
        make_payload(): (1,),
        make_payload(*range(1, 21)): (None,),
        make_payload(1)[:-1]: None,
        make_payload(1) + "]": None,
        "{}": None,
    }
    check(windows.first_free_workspace, "workspaces", "slot", cases)


def make_coordinates_response(feels_like, dt=15, **extra_fields):
    current = {
        "dt": dt,
        "sunrise": 10,
        "sunset": 20,
        "feels_like": feels_like,
        "weather": [{"main": "Clear"}],
    }
    return json.dumps({"current": current, **extra_fields})


GALE_ALERTS = [
    {
        "event": "Gale",
        "start": START.timestamp() + 300,
        "end": START.timestamp() + 38 * 3600,
    }
]


def test_temperature_status_filters_by_chip(check):
    gpu = "gpu-pci-01\n  temp1_input: 80.0\n"
    cpu = "cpu.therm-isa-00\nCore:\n  temp1_input: 41.0\n"
    cases = {
        f"{gpu}\n{cpu}": (41.0,),
        f"cpu.therm-isa-00\n  fan1_input: 9.0\n\n{gpu}": None,
        gpu: None,
    }
    check(system.temperature_status, "sensors", "celsius", cases, chip="cpu.therm")


def test_disk_status_filters_by_mount_point(check):
    cases = {
        "/dev/a 9G 1G 8G 11% /\n/dev/b 9G 2G 7G 22% /my home\n": ("7G",),
        "/dev/b 9G 2G 7G 22% /x/my home": None,
    }
    check(system.disk_status, "df", "available", cases, mount="/my home")


def test_audio_status_shows_gain_instead_of_percent(check):
    cases = {
        "[62%] [-12.50dB] [on]": ("-12.50dB",),
        "[62%] [on]": ("62%",),
        "[62%] [-1.00dB] [off]": ("MUTE",),
    }
    check(devices.audio_status, "amixer", "full_text", cases, show_gain=True)


def test_media_levels_are_clamped_and_volume_up_unmutes(spark, tables):
    actions = "volume_up volume_up volume_mute volume_down mic_mute brightness_down volume_up".split()
    data_dir = tables(key_presses=[{"action": action} for action in actions])
    assert collect_rows(
        devices.volume_brightness_levels(spark, data_dir, volume_step=49),
        "volume muted brightness",
    ) == [
        (99, False, 50),
        (100, False, 50),
        (100, True, 50),
        (51, True, 50),
        (51, True, 40),
        (100, False, 40),
    ]
