import gzip

import pytest

from homeworth.__main__ import discover_jobs, main
from homeworth.plans import features, features_sql, regression
from homeworth.sales import CSV_HEADERS
from tests.helpers import assert_same_rows, read_arrow, run_sql, write_csv_files


@pytest.fixture
def csv_dir(sample_dir, tmp_path):
    return write_csv_files(tmp_path / "csv", read_arrow(sample_dir, "listing_lines"))


def test_prepare_listing_folder_resumes_after_interruption(
    spark, sample_dir, csv_dir, out, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(features.Preprocessor, "save", raise_interrupted)
        features.prepare_listing_folder(spark, csv_dir, out.path)
    files_before_resume = out.read("lines").inputFiles()
    for _ in range(2):
        prepared_df = features.prepare_listing_folder(spark, csv_dir, out.path)
        assert_same_rows(prepared_df, run_sql(features_sql.PREPARED_FILES, sample_dir))
    assert out.read("lines").inputFiles() == files_before_resume
    assert set(out.listing()) >= {
        "files",
        "lines",
        "quarantine",
        "features",
        "preparation",
    }


@pytest.mark.parametrize(
    "job", [features.prepare_listing_folder, regression.regress_price_folder]
)
def test_job_fails_when_column_is_missing_from_all_files(spark, tmp_path, out, job):
    (tmp_path / "a.csv").write_text("Rooms,price\n3,100\n")
    with pytest.raises(ValueError, match="absent from every CSV file: .*Price"):
        job(spark, str(tmp_path / "a.csv"), out.path)


def test_source_columns_of_derived_features_are_required(spark, tmp_path, out):
    headers = [
        header for header in CSV_HEADERS.values() if header not in ("Rooms", "Date")
    ]
    (tmp_path / "a.csv").write_text(
        ",".join(headers) + "\n" + ",".join("1" * len(headers))
    )
    with pytest.raises(ValueError, match="absent from every CSV file: Date, Rooms"):
        features.prepare_listing_folder(spark, str(tmp_path / "a.csv"), out.path)


def test_price_regression_reports_non_numeric_columns(spark, csv_dir, out):
    with pytest.raises(ValueError, match="hold no number: Suburb, Type, "):
        regression.regress_price_folder(spark, csv_dir, out.path)
    assert "model" not in out.listing()


def test_cli_loads_folder_and_rejects_changed_input_on_rerun(
    spark, csv_dir, out, capsys
):
    argv = ["--show", "2", "load_listing_folder", csv_dir, out.path]
    main(argv)
    assert "property_count" in capsys.readouterr().out
    with open(f"{csv_dir}/late.csv", "w") as late_file:
        late_file.write("Price\n1\n")
    with pytest.raises(ValueError, match="choose a new output folder"):
        main(argv)


def test_every_job_has_a_docstring():
    assert all(job.__doc__ for job in discover_jobs().values())
