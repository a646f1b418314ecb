"""Test how the source readers reject invalid records and read raw file folders. All malformed input is synthetic."""

import json
import os
from datetime import datetime
from pathlib import Path

import pytest

from gridweek.plans import history, training
from gridweek.plans.inputs import DailyInputs, read_model_temperatures
from gridweek.queries import feeds
from gridweek.queries.readings import assemble_sources, select_readings
from gridweek.sources import downloads, energy_csv, stations
from gridweek.sources.series import deduplicate_hours_with_audit, get_superseded_rows
from gridweek.sources.tables import read_table
from gridweek.storage.reports import Reports
from tests.support import (
    MIX_HEADER,
    NAN,
    RUN_DATE,
    RUN_MIDNIGHT,
    VOLUME_HEADER,
    make_energy_file,
    hours,
    member,
    pack,
    page,
    rows,
    series,
    make_station_file,
    write_tables,
)

MIX = "electriciteitsmix-2025-uur-data.csv"
SUN = "zon-2025-uur-data.csv"
NEW_YEAR = datetime(2025, 1, 1)


def write_raw_file(folder: Path, file: dict, mtime: int = 1_700_000_000) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / file["file_name"]).write_text(file["file_text"])
    os.utime(folder / file["file_name"], (mtime, mtime))


def test_merge_fans_out_duplicate_keys_and_reports_rejects(spark, tmp_path, reports):
    files = [
        make_energy_file(
            1,
            MIX,
            MIX_HEADER,
            f"u,{NEW_YEAR},10,0.1",
            "",
            "u,soon,1,1",
            f"u,{NEW_YEAR},20,0.2",
        ),
        make_energy_file(1, SUN, VOLUME_HEADER, *[f"u,{NEW_YEAR},3"] * 3),
        make_energy_file(
            1, "wind-2025-uur-data.csv", "validfrom (UTC),volume (MWh)", f"{NEW_YEAR},1"
        ),
        make_energy_file(1, "wind-2024-uur-data.csv", file_text=None),
    ]
    merged_df = history.merge_exports(
        spark, write_tables(tmp_path, energy_files=files), energy_csv.HISTORY, reports
    )

    assert (
        rows(merged_df, "total_volume", "volume_sun", "volume_land_wind")
        == [(10, 3, None)] * 3 + [(20, 3, None)] * 3
    )
    assert rows(
        reports["rejected_energy_lines"], "file_name", "line_no", "line", "reason"
    ) == [
        (MIX, 4, "u,soon,1,1", "invalid time"),
        ("wind-2024-uur-data.csv", None, None, "empty file"),
        ("wind-2025-uur-data.csv", None, None, "no column volume (kWh)"),
    ]
    assert rows(reports["missing_sources"], "item_id", "source_name") == [
        (1, "sea-wind")
    ]


def test_station_rejects_have_reasons(spark, tmp_path, reports):
    files = [
        make_station_file(7, "7,20250101,1,0,-12", "7,20250101,25,0,3"),
        make_station_file(8, header="# STN,YYYYMMDD,HH"),
    ]
    lines_df = stations.read_lines(
        downloads.station_files(spark, write_tables(tmp_path, station_files=files)),
        reports,
    )

    assert rows(lines_df, "time", "air_temperature") == [(NEW_YEAR, -1.2)]
    assert rows(
        reports["rejected_station_lines"], "station_id", "line_no", "reason"
    ) == [
        (7, 34, "invalid date or hour"),
        (8, None, "no column T"),
    ]


def test_training_frame_reads_raw_download_folder(spark, tmp_path, reports):
    write_raw_file(
        tmp_path, make_energy_file(0, MIX, MIX_HEADER, f"u,{NEW_YEAR},10,0.1")
    )
    write_raw_file(tmp_path, make_energy_file(0, SUN, VOLUME_HEADER, f"u,{NEW_YEAR},9"))
    write_raw_file(
        tmp_path / "again",
        make_energy_file(0, SUN, "volume (kWh),validfrom (UTC)", f"2,{NEW_YEAR}"),
        1_700_000_001,
    )
    write_raw_file(
        tmp_path,
        make_energy_file(
            0, "zeewind-2025-uur-data.csv", VOLUME_HEADER, f"u,{NEW_YEAR},4"
        ),
    )
    write_raw_file(
        tmp_path / "item_id=5",
        make_energy_file(5, SUN, VOLUME_HEADER, f"u,{NEW_YEAR},7"),
    )
    write_raw_file(tmp_path, make_station_file(260, "260,20250101,1,0,35"))

    training_df = training.training_frame(spark, str(tmp_path), reports)

    columns = (
        "item_id",
        "emissionfactor",
        "volume_sun",
        "volume_land_wind",
        "volume_sea_wind",
        "air_temperature",
    )
    assert rows(training_df, *columns) == [
        (0, 0.1, 2, None, 4, 3.5),
        (5, None, 7, None, None, None),
    ]


def test_raw_file_names_preserve_special_characters(spark, tmp_path):
    name = "zon-uur-voorspelling (1)+50%.csv"
    write_raw_file(tmp_path, make_energy_file(0, name, VOLUME_HEADER))
    assert rows(
        energy_csv.find_files(spark, str(tmp_path)).listing, "file_name", "kind"
    ) == [(name, "forecast")]


def test_empty_raw_file_is_rejected_and_modification_times_are_ignored(
    spark, tmp_path, reports
):
    write_raw_file(tmp_path, make_energy_file(0, MIX))
    write_raw_file(
        tmp_path,
        make_energy_file(0, "zon-2024-uur-data.csv", VOLUME_HEADER, f"u,{NEW_YEAR},1"),
        1_800_000_000,
    )
    write_raw_file(
        tmp_path / "a b+c%",
        make_energy_file(0, "zon-2025-uur-data.csv", VOLUME_HEADER, f"u,{NEW_YEAR},2"),
    )

    assert rows(
        training.training_frame(spark, str(tmp_path), reports), "volume_sun"
    ) == [(2,)]
    assert rows(reports["rejected_energy_lines"], "file_name", "reason") == [
        (MIX, "empty file")
    ]


def test_folder_without_exports_raises(spark, tmp_path):
    write_raw_file(tmp_path, make_energy_file(0, "notes.txt", "nothing to read"))
    with pytest.raises(FileNotFoundError, match="uur-data"):
        energy_csv.find_files(spark, str(tmp_path))


def test_missing_page_drops_only_affected_dataset(spark, tmp_path, reports):
    yesterday = RUN_MIDNIGHT - hours(1)
    pages = [
        page(1, "mix", status_code=503),
        page(1, "mix", [member("pending"), member(yesterday)]),
        page(2, "mix", [member(yesterday)], last=3),
        page(2, "mix", page_no=2, body='{"hydra:member": [{"validfrom"'),
        page(2, "sun", [member(RUN_MIDNIGHT)], classification=1),
    ]
    inputs = DailyInputs.read(
        spark, write_tables(tmp_path, api_pages=pages), [RUN_DATE], reports
    )

    assert rows(inputs.hours(), "item_id", "time") == [
        (1, yesterday),
        (2, RUN_MIDNIGHT),
    ]
    assert rows(
        reports["rejected_pages"], "item_id", "member_no", "bad_stamp", "reason"
    ) == [
        (1, None, None, "status 503"),
        (1, 1, "pending", "invalid time"),
        (2, None, None, "malformed JSON"),
    ]
    assert rows(reports["missing_pages"], "item_id", "first_page", "reason") == [
        (2, 2, "every attempt failed"),
        (2, 3, "never fetched"),
    ]


def test_page_body_must_be_single_json_object(spark, tmp_path):
    valid_member = json.dumps(member(NEW_YEAR))
    bodies = [
        f'{{"hydra:member":[{valid_member}{extra}]}}'
        for extra in ("", ",1", ',{"volume":NaN}', ',{"volume":NaN},1')
    ]
    bodies += [
        body + suffix
        for body in bodies[:2]
        for suffix in ('],"x":[1', ",{}", "]}", " ")
    ]
    folder = write_tables(
        tmp_path,
        api_pages=[page(item, "mix", body=body) for item, body in enumerate(bodies)],
    )
    assert rows(feeds.flatten_mix_pages(spark, folder), "item_id") == [
        (0,),
        (1,),
        (7,),
        (11,),
    ]


def test_missing_pages_are_counted_without_exploding_page_range(spark, tmp_path):
    pages = [
        page(1, "mix", last=2**31 - 1),
        *(page(1, "mix", page_no=number) for number in (-3, 0, 7, 2**31 - 1)),
    ]
    assert rows(
        feeds.run_readiness(spark, write_tables(tmp_path, api_pages=pages)),
        "pages_missing",
    ) == [(2**31 - 4,)]


def test_large_manifest_lists_every_page_once(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        api_pages=[page(1, "mix", last=200_000), page(1, "mix", page_no=70_000)],
    )
    agg_exprs = (
        "count(*)",
        "count(DISTINCT page_no)",
        "max(page_no)",
        "count_if(landed)",
    )
    assert tuple(feeds.page_manifest(spark, folder).selectExpr(*agg_exprs).first()) == (
        200_000,
        200_000,
        200_000,
        2,
    )


def test_invalid_pack_does_not_supersede_earlier_valid_pack(spark, tmp_path, reports):
    packs = [
        pack(1, [4.0, NAN]),
        pack(1, None),
        pack(1, [1.0], step=0),
        pack(1, [1.0], time_start=0),
        pack(1, [1.0], time_start=-(2**63), time_end=2**63 - 1),
    ]
    temperatures_df = read_model_temperatures(
        spark, write_tables(tmp_path, weather_packs=packs), [RUN_DATE], reports
    )

    assert rows(temperatures_df, "time", "air_temperature") == [
        (RUN_MIDNIGHT, 4.0),
        (RUN_MIDNIGHT + hours(1), None),
    ]
    assert [
        reason for _, reason in rows(reports["rejected_packs"], "pack_id", "reason")
    ] == [
        "no values",
        "step is not positive",
        "too few values",
        "times are out of range",
    ]


def test_only_conflicting_hours_have_superseded_rows(spark, tmp_path):
    input_rows = series(1, [0.1, 0.2, NAN]) + series(1, [0.1, None, None])
    raw_df = read_table(
        spark, write_tables(tmp_path, series_hours=input_rows), "series_hours"
    )
    assert rows(
        get_superseded_rows(raw_df, deduplicate_hours_with_audit(raw_df)), "row_id"
    ) == [(input_rows[1]["row_id"],)]


def test_readings_are_selected_by_known_source_names(spark, sample_folder):
    assert assemble_sources(spark, sample_folder, ["sun"]).columns == [
        "item_id",
        "time",
        "volume_sun",
        "n_sources",
    ]
    with pytest.raises(ValueError, match="Unknown sources"):
        select_readings(spark, sample_folder, ["solar"])


def test_merging_load_into_history_is_idempotent(spark, tmp_path):
    next_hour = NEW_YEAR + hours(1)
    loads = [
        [
            make_energy_file(
                1, SUN, VOLUME_HEADER, f"u,{NEW_YEAR - hours(1)},1", f"u,{NEW_YEAR},2"
            )
        ],
        [make_energy_file(1, SUN, VOLUME_HEADER, f"u,{NEW_YEAR},", f"u,{next_hour},3")],
    ]
    table = history.HistoryTable(spark, str(tmp_path / "history"))
    for load_no in (1, 2, 2):
        folder = write_tables(
            tmp_path / f"load-{load_no}", energy_files=loads[load_no - 1]
        )
        table.merge_load(energy_csv.find_files(spark, folder), load_no, Reports(spark))

    assert rows(table.outcome_of(2), "outcome", "volume") == [
        ("inserted", 3),
        ("kept", 1),
        ("updated", None),
    ]
    assert table.read().count() == 3
