"""Synthetic edge-case rows for the tests. Malformed values are intentional."""

import json
from datetime import date, datetime

import numpy as np

from tests.support import (
    MIX_HEADER,
    MONDAY,
    NAN,
    RUN_MIDNIGHT,
    VOLUME_HEADER,
    make_energy_file,
    hours,
    member,
    pack,
    page,
    reading,
    series,
    make_station_file,
    make_weather_driven_series,
)


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Return edge-case rows for each table. All series and station ids are negative."""
    measured_rows, covariate_rows = _build_series_rows()
    return {
        "series_hours": measured_rows,
        "covariate_hours": covariate_rows,
        "energy_files": _build_energy_files(),
        "station_files": _build_station_files(),
        "grid_points": [
            {"item_id": -1, "station_id": -1},
            {"item_id": -2, "station_id": -1},
            {"item_id": -3},
        ],
        "api_pages": _build_pages(),
        "weather_packs": _build_packs(),
        "grid_readings": _build_readings(),
    }


def _build_series_rows() -> tuple[list[dict], list[dict]]:
    with_leading_nulls = [None] * 300 + [0.2, 0.4, 0.3, 0.7] * 67
    series_with_horizon = [
        *(
            make_weather_driven_series(-length, length + 168)
            for length in (1, 2, 24, 25, 47, 48, 168, 169, 215, 216, 383, 384)
        ),
        make_weather_driven_series(-1001, 568, noise=0),
        make_weather_driven_series(-1002, 568, emissionfactor=0.1),
        make_weather_driven_series(-1003, 568, emissionfactor=0.0),
        make_weather_driven_series(-1004, 568, emissionfactor=NAN),
        make_weather_driven_series(
            -1005, 568, emissionfactor=np.resize(np.linspace(0.1, 0.7, 24), 568)
        ),
        make_weather_driven_series(-1006, 568, emissionfactor=with_leading_nulls),
        make_weather_driven_series(-1007, 568, air_temperature=with_leading_nulls),
        make_weather_driven_series(
            -1008, 568, air_temperature=[None] * 410 + [3.0, 4.0] * 79
        ),
        make_weather_driven_series(
            -1009, 568, air_temperature=NAN, volume_sea_wind=None
        ),
        make_weather_driven_series(-1010, 568, air_temperature=0.1, total_volume=0.0),
        make_weather_driven_series(-1011, 568, start=datetime(1969, 12, 20, 7)),
        make_weather_driven_series(-1012, 568, start=datetime(2024, 10, 14, 5)),
    ]
    measured_rows = [row for rows in series_with_horizon for row in rows[:-168]]
    covariate_rows = [row for rows in series_with_horizon for row in rows[-168:]]

    with_gaps = make_weather_driven_series(-1013, 1100)
    measured_rows += with_gaps[:200] + with_gaps[230:700] + with_gaps[899:900]
    covariate_rows += [
        row | {"air_temperature": None} for row in with_gaps[850:903]
    ] + with_gaps[903:]
    with_null_targets = make_weather_driven_series(-1014, 600)
    measured_rows += with_null_targets[:200] + [
        row | {"emissionfactor": None} for row in with_null_targets[200:400]
    ]
    covariate_rows += with_null_targets[400:450] + with_null_targets[451:]
    with_corrections = make_weather_driven_series(-1015, 300)
    measured_rows += (
        with_corrections
        + with_corrections[:5]
        + series(-1015, [None, NAN, 0.9], MONDAY, air_temperature=None)
    )
    return measured_rows, covariate_rows + make_weather_driven_series(-1016, 168)


def _build_energy_files() -> list[dict]:
    mix_file = "electriciteitsmix-x-uur-data.csv"
    sun_file = "zon--uur-data.csv"
    first_hour = "2024-03-31 02"
    second_hour = "2024-03-31 03"
    numbers = [
        "1e3",
        " -2.5 ",
        ".5",
        "7.",
        "+1",
        "1d",
        "0x10",
        "Infinity",
        "1e999",
        "NaN",
        "1 2",
        '" 8 "',
        '""',
    ]
    timestamps = [
        "2024-02-30 00:00:00",
        "2024-03-01",
        "2024-3-1 0:00:00",
        "2024-03-01T00:00:00",
        "2024-03-01 00:00:00Z",
    ]
    return [
        make_energy_file(
            -1,
            mix_file,
            MIX_HEADER,
            *(f"u,{first_hour}:00:00,{number},{number}" for number in numbers),
        ),
        make_energy_file(
            -1,
            mix_file,
            MIX_HEADER,
            *(f"u,{timestamp},1,1" for timestamp in timestamps),
            ",,,",
            "u",
            MIX_HEADER,
            "  ",
        ),
        make_energy_file(
            -1,
            mix_file,
            "\ufeff",
            " ",
            MIX_HEADER,
            f"u, {second_hour}:00:00 ,9,",
            f"u,{second_hour}:00:00,,0.2",
            end="\r\n",
        ),
        make_energy_file(
            -1,
            sun_file,
            '"a,b","volume (kWh)","validfrom (UTC)"',
            f'"say ""hi"", ok",4,"{first_hour}:00:00"',
        ),
        make_energy_file(
            -1,
            sun_file,
            VOLUME_HEADER,
            f'5" disk,{first_hour}:00:00',
            landed_at=datetime(2025, 1, 14),
        ),
        make_energy_file(
            -2,
            sun_file,
            MIX_HEADER,
            f"u,{first_hour}:00:00,1,0.5",
            landed_at=datetime(2025, 1, 15),
        ),
        make_energy_file(-2, sun_file, VOLUME_HEADER, f"u,{first_hour}:00:00,2,extra"),
        make_energy_file(-2, mix_file, VOLUME_HEADER, f"u,{first_hour}:00:00,1"),
        make_energy_file(
            -3, "zon-uur-data.csv", VOLUME_HEADER, f"u,{first_hour}:00:00,1"
        ),
        make_energy_file(
            -3,
            "zon-uur-voorspelling-uur-data.csv",
            VOLUME_HEADER,
            f"u,{first_hour}:00:00,1",
        ),
        make_energy_file(
            -3,
            "zeewind-uur-voorspelling.csv",
            VOLUME_HEADER,
            f"u,{first_hour}:00:00,1",
            f"u,{first_hour}:00:00,1",
        ),
        make_energy_file(
            -3,
            "electriciteitsmix-uur-voorspelling.csv",
            MIX_HEADER,
            f"u,{first_hour}:00:00,1,1",
        ),
        make_energy_file(-3, "wind-1-uur-data_csv", VOLUME_HEADER),
        make_energy_file(-3, "wind-1-uur-data.csv", VOLUME_HEADER, end=""),
        make_energy_file(-3, "wind-2-uur-data.csv"),
        make_energy_file(-3, "wind-3-uur-data.csv", file_text=None),
    ]


def _build_station_files() -> list[dict]:
    malformed_lines = [
        "1,20240230,1,0,5",
        "1,20240331,0,0,5",
        "1,20240331,25,0,5",
        "1,20240331,1.5,0,5",
        "1,2024331,1,0,5",
    ]
    correction_lines = ["1,7,4,20240331", "1,9,4,20240331", "1,80,1,20250121"]
    return [
        make_station_file(
            -1,
            "  1,20240331,    3,  200,  -12",
            "1,20240331,4,0,3",
            "1,20241231,24,0,",
            *malformed_lines,
            " ",
            "x",
        ),
        make_station_file(
            -1, *correction_lines, header="# STN, T,HH , YYYYMMDD ", end="\r\n"
        ),
        make_station_file(-1, "1,20240331,3"),
        make_station_file(-2, "1,20240331,3,0,5", header="# STN,YYYYMMDD,HH,DD,T10N"),
        make_station_file(-2, file_text="too short"),
        make_station_file(-2, file_text=None),
    ]


def _build_pages() -> list[dict]:
    last_hour = RUN_MIDNIGHT - hours(1)
    first_hour = RUN_MIDNIGHT - hours(672)
    body = json.dumps({"hydra:member": [member(last_hour)]})
    invalid_bodies = [
        None,
        "",
        "<html>",
        body[:-1],
        body + "}",
        body + " x",
        f"[{body}]",
        f"{body},{body}",
        "null",
        "{}",
    ]
    time_suffixes = [
        "T01:00:00+01:00",
        "T02:00:00-03:30",
        "T03:00:00",
        "T04:00:00Z",
        "T05:00:00.5Z",
        " 06:00:00",
        "T25:00:00",
    ]
    numbers = [
        "12",
        1.5e-7,
        "",
        None,
        "NaN",
        "Infinity",
        True,
        [1],
        {"value": 1},
        "1d",
        -3,
        10**30,
    ]
    forecast_members = [
        member(RUN_MIDNIGHT + hours(hour), hour) for hour in range(-1, 169)
    ]
    return [
        *(
            page(-1, "mix", body=invalid_body)
            for invalid_body in [*invalid_bodies, body.replace('"', "'")]
        ),
        *(
            page(-1, "sun", members)
            for members in ({"validfrom": "2025-01-20T00:00:00"}, "[]", None, 3)
        ),
        page(-1, "land-wind", [member(last_hour)], status_code=None),
        page(-1, "sea-wind", [member(last_hour)], status_code=429),
        page(
            -2,
            "mix",
            [
                1,
                None,
                "text",
                [],
                {},
                member(last_hour),
                member(None),
                member(20250120),
            ],
        ),
        page(
            -2,
            "mix",
            [member(f"2025-01-20{suffix}") for suffix in time_suffixes]
            + [member("2024-03-31T02:00:00")],
        ),
        page(
            -2,
            "sun",
            [
                member(last_hour - hours(hour), number, number)
                for hour, number in enumerate(numbers)
            ],
        ),
        page(-2, "sun", [member(last_hour, 5), member(last_hour, None)], page_no=9),
        page(
            -2,
            "land-wind",
            [
                member(time)
                for time in (first_hour - hours(1), first_hour, RUN_MIDNIGHT)
            ],
        ),
        page(
            -2,
            "sea-wind",
            body=json.dumps(
                {"hydra:view": 3, "hydra:member": [member(last_hour)]}, indent=2
            ),
        ),
        page(-2, "sun", forecast_members, classification=1),
        page(-2, "mix", forecast_members, classification=1, last=2),
        page(-2, "Sun", [member(last_hour)], last=3),
        page(-3, "mix", [member(last_hour)], last=4),
        page(-3, "mix", [member(last_hour)], last="9&page=2"),
        page(-3, "mix", last=7, status_code=500),
        page(-3, "sun", [member(last_hour)], page_no=2),
        *(
            page(-4, "mix", last=last_page, request_id=str(last_page))
            for last_page in (0, -2, "2&x=1", "", "2.0", 10**12)
        ),
        page(-4, "mix", [member(last_hour + hours(24))], run_date=date(2025, 1, 22)),
    ]


def _build_packs() -> list[dict]:
    valid_pack = pack(-1, [1.0, 2.0])
    return [
        pack(-1, [7.0] * 1000, RUN_MIDNIGHT - hours(700)),
        pack(-1, [1.0, NAN, None, 4.0]),
        pack(-1, [1.0, 2.0], time_end=valid_pack["time_end"] + 1),
        pack(-1, [1.0, 2.0], time_end=valid_pack["time_end"] - 3600),
        *(pack(-1, [1.0], step=step) for step in (0, -3600, 900)),
        pack(-1, None),
        pack(-1, []),
        pack(-2, [7.0] * 1000, RUN_MIDNIGHT - hours(700)),
        pack(-2, [9.0], model_name="KNMI_SEAMLESS"),
        pack(-3, [1.0, 2.0], time_end=valid_pack["time_end"] - 3599),
        pack(-4, [1.0]),
        pack(-4, [1.0, 2.0, 3.0], datetime(2024, 3, 31, 1)),
    ]


def _build_readings() -> list[dict]:
    time = RUN_MIDNIGHT - hours(1)
    landed_at = RUN_MIDNIGHT + hours(6)
    polled_volumes = [1.0, 1.0, 2.0, 2.0, 2.0, 1.0, None, NAN, None, 1.0, 1.0, 1.0, 1.0]
    polled_rows = [
        reading(-1, 2, time, volume, landed_at + hours((poll_no - 4) * 0.3))
        for poll_no, volume in enumerate(polled_volumes)
    ]
    quarter_hour_values = [
        (10.0, 0.2),
        (30.0, 0.4),
        (-1.0, 0.9),
        (NAN, 0.5),
        (5.0, None),
        (0.0, 0.3),
    ]
    dst_start = datetime(2024, 3, 31, 2)
    return [
        *polled_rows,
        *polled_rows[:3],
        reading(-1, 27, time, 5.0, landed_at, emissionfactor=0.3),
        reading(-1, 27, time, 6.0, landed_at, emissionfactor=NAN),
        reading(-1, 27, time, 7.0, landed_at - hours(1), emissionfactor=0.1),
        *(reading(-1, code, time, None, landed_at) for code in (1, 17, 41)),
        *(
            reading(-1, 2, time, 3.0 + lead, time - hours(lead), classification=1)
            for lead in (-1, 0, 1, 2, 167, 168)
        ),
        *(
            reading(-1, 1, RUN_MIDNIGHT + hours(hour), 1.0, landed_at, classification=1)
            for hour in (0, 167, 168)
        ),
        *(
            reading(-2, 1, dst_start + hours(hour), kwh, landed_at)
            for hour, kwh in ((-3, None), (-1, 0.0), (4, NAN))
        ),
        *(
            reading(-2, 2, time, 1.0, landed_at + hours(delay))
            for delay in (0, 36, 72.01, 72.01, 90, 200)
        ),
        *(
            reading(
                -3,
                27,
                dst_start + hours(index / 4),
                volume,
                landed_at,
                granularity=4,
                emissionfactor=factor,
            )
            for index, (volume, factor) in enumerate(quarter_hour_values)
        ),
    ]
