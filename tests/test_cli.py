import json

import pytest

from shelfcast.cli import main
from shelfcast.jobs.evaluation import InvalidSubmission
from tests.support import read_csv_folder


@pytest.fixture
def run(spark, hand_dir, tmp_path, capsys):
    def run_job(*args: str) -> dict:
        main([*args, "--input", hand_dir, "--output", str(tmp_path)])
        return json.loads(capsys.readouterr().out)

    return run_job


def test_samples_job_can_be_resumed(run):
    assert list(run("samples", "--until", "samples")) == ["samples"]
    report = run("samples", "--resume", "--shop", "2")
    assert report["samples"]["reused"]
    assert report["extract"]["shop_rows"] == 4


def test_neighbour_job_backtests_months_before_target(run):
    report = run("neighbours", "--target-month", "33", "--suffix", "_early")
    assert [fold["date_block_num"] for fold in report["backtest"]] == [31, 32]
    assert "submission_early" in report["submission"]


def test_delivery_name_is_used_as_idempotency_key(run):
    assert run("deliver", "--delivery", "monday")["merged"]
    assert run("deliver", "--delivery", "monday") == {
        "merged": False,
        "rebuilt_months": [],
    }


def test_scoring_stream_uses_saved_model(spark, run):
    assert len(run("fit-linear")["coefficients"]) == 11
    assert spark.read.parquet(*run("stream", "scoring")["folders"]).count() == 6


def test_neighbour_job_runs_from_shop_files_without_raw_sales(
    run, hand_dir, tmp_path, capsys
):
    run("split-by-shop")
    pairs_args = ["--pairs", f"{hand_dir}/forecast_pairs.parquet"]
    main(
        [
            "neighbours",
            *pairs_args,
            "--shop-files",
            f"{tmp_path}/shops",
            "--output",
            str(tmp_path),
        ]
    )
    submission = read_csv_folder(json.loads(capsys.readouterr().out)["submission"])
    assert list(submission.item_cnt_month) == [6, 3.5, 0.5, 0, 0.5, 0.5]


def test_stacking_job_accepts_path_model_and_feature_options(spark, run, tmp_path):
    (pairs_path := tmp_path / "wanted.csv").write_text(
        "ID,shop_id,item_id\n8,1,10\n9,2,11\n"
    )
    options = "--members linear logistic --encodings --lag-columns item_price shop_mean".split()
    report = run("stack", "--pairs", str(pairs_path), *options)
    assert {error["model"] for error in report["first_level_errors"]} == {
        "linear",
        "logistic",
    }
    assert list(read_csv_folder(report["submission"]).ID) == [8, 9]
    (features_path,) = tmp_path.glob("scaled_features/v*")
    stored_columns = set(spark.read.parquet(str(features_path)).columns)
    assert {"item_id_me", "item_price_lag_12", "shop_mean_lag_1"} <= stored_columns
    assert "item_mean_lag_1" not in stored_columns


def test_submission_is_scored_by_id(run, tmp_path):
    (submission_path := tmp_path / "mine.csv").write_text(
        "ID,item_cnt_month\n5,1\n4,1\n3,0\n2,0\n1,7\n0,4\n"
    )
    (overall_metrics,) = run(
        "score", "--submission", str(submission_path), "--month", "33"
    )["overall"]
    assert list(overall_metrics.values()) == [33, None, 6, 13, 13, 1]


def test_invalid_submission_error_lists_offending_ids(run, tmp_path):
    lines = "ID,item_cnt_month 0,1 0,1 1,NaN 2, 3,inf 77,1 x,1".split()
    (submission_path := tmp_path / "mine.csv").write_text("\n".join(lines))
    with pytest.raises(InvalidSubmission) as exc_info:
        run("score", "--submission", str(submission_path), "--month", "33")
    assert str(exc_info.value).split("; ") == [
        "month 33: 3 IDs without a finite value (1, 2, 3)",
        "month 33: 2 missing IDs (4, 5)",
        "month 33: 1 repeated IDs (0)",
        "month 33: 2 unknown IDs (x, 77)",
    ]


def test_query_result_is_written_as_parquet(spark, run):
    result_df = spark.read.parquet(*run("query", "ordered_series")["folders"])
    assert result_df.filter("level = 'shop' AND key_value = 1").first().months == [
        22,
        31,
        32,
        33,
    ]


@pytest.mark.parametrize(
    "job",
    [
        "features",
        "split-by-shop",
        "neighbour-chain",
        "pooled",
        "stream panel --compact",
        "encode",
        "backlog",
        *(
            f"stream {name}"
            for name in ("totals", "panel", "neighbours", "enrich", "monitor")
        ),
    ],
)
def test_job_commits_output_and_prints_report(run, tmp_path, job):
    assert run(*job.split())
    assert list(tmp_path.glob("*/_commits/000001.json"))
