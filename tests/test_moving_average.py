"""The exponential average goes on across batches and restarts per security."""

import pandas as pd
import pytest

from tickfold.operators.series import _ema_over_sorted_rows


@pytest.mark.parametrize("size", [1, 2, 3, 6])
def test_average_does_not_depend_on_batches(size):
    rows = pd.DataFrame({"ISIN": list("AAAABB"), "Date": range(6), "open": [8.0, 4.0, 2.0, 10.0, 1.0, 3.0]})
    batches = (rows.iloc[i : i + size].reset_index(drop=True) for i in range(0, len(rows), size))
    out = pd.concat(list(_ema_over_sorted_rows(0.5)(batches)))
    assert out["ema_open_20d"].tolist() == [8.0, 6.0, 4.0, 7.0, 1.0, 2.0]
    assert out["opening_price_eur"].tolist() == rows["open"].tolist()
