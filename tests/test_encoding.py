import pyarrow as pa
import pytest

from homeworth.operators import encoding, lookup
from homeworth.operators.cleaning import fill_missing_categories
from homeworth.operators.encoding import Vocabulary
from homeworth.plans.features import one_hot_encode
from homeworth.preparation import SLOT_COLUMNS
from homeworth.sources.tables import read_table
from tests.helpers import assert_same_rows


def levels(spark, values):
    return spark.createDataFrame(pa.table({"kind": values}))


def test_one_hot_drops_first_category(spark):
    df = fill_missing_categories(levels(spark, ["u", "h", None, "t"]), ["kind"])
    vocabulary = Vocabulary.fit(df, ["kind"])
    indices = dict(
        vocabulary.one_hot(df.union(levels(spark, ["new"])), ["kind"]).collect()
    )
    assert indices == {"Unknown": None, "h": 0, "t": 1, "u": 2, "new": None}
    assert vocabulary.indicator_names(["kind"]) == ["kind_h", "kind_t", "kind_u"]


def test_reloaded_vocabulary_label_encodes_in_code_point_order(spark, out):
    Vocabulary.fit(levels(spark, ["b", "a", "C", "b", None]), ["kind"]).save(out)
    encoded_df = Vocabulary.load(out).label_encode(
        levels(spark, ["a", "b", "C", "c", None]), "kind"
    )
    assert dict(encoded_df.collect()) == {"C": 0, "a": 1, "b": 2, "c": -1, None: -1}


def test_high_and_low_cardinality_encoding_paths_match(
    spark, awkward_dir, monkeypatch, set_conf
):
    sales_df = read_table(spark, awkward_dir, "listings").select(
        "row_id", "seller", "suburb"
    )

    def fit_and_encode() -> pa.Table:
        vocabulary = Vocabulary.fit(sales_df, ["suburb", "seller"])
        one_hot_df = vocabulary.one_hot(sales_df.repartition(4), ["seller"])
        return vocabulary.label_encode(one_hot_df, "suburb").toArrow()

    expected = fit_and_encode()
    monkeypatch.setattr(encoding, "MAX_FEW_LEVELS", 3)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 15)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(fit_and_encode(), expected)


def test_indicator_names_raises_when_size_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_INDICATOR_NAME_BYTES", 10)
    with pytest.raises(ValueError, match="label-encode or drop kind"):
        Vocabulary.fit(levels(spark, ["a", "b"]), ["kind"]).indicator_names(["kind"])


def test_stored_indicators_match_slot_columns(spark, awkward_dir, out):
    one_hot_encode(spark, awkward_dir, out.path)
    for row in out.read("indicators").collect():
        assert row.features == {
            row[name]: 1.0 for name in SLOT_COLUMNS if row[name] is not None
        }
