"""Tests for hub placement against a NumPy reference, and geographic jobs on degenerate inputs."""

from __future__ import annotations

import numpy as np
import pytest

from orderloom import analytics, schemas
from tests.compare import assert_same_rows, query
from tests.datasets import write_inputs


def expected_hubs(folder: str) -> list[tuple]:
    zip_locations = query(
        folder,
        """SELECT -count(*), zip_code_prefix, lat, lng
           FROM wide_orders JOIN centres USING (zip_code_prefix) GROUP BY ALL""",
    )
    zip_locations = np.array(sorted(zip_locations))
    order_counts = -zip_locations[:, 0]
    coordinates = zip_locations[:, 2:]
    hubs = coordinates[:8].copy()
    for _ in range(10):
        nearest_hub = ((coordinates[:, None] - hubs) ** 2).sum(axis=2).argmin(axis=1)
        for hub_index in set(nearest_hub):
            hubs[hub_index] = np.average(
                coordinates[nearest_hub == hub_index],
                0,
                order_counts[nearest_hub == hub_index],
            )
    return [
        (
            n + 1,
            *map(float, hub),
            int((nearest_hub == n).sum()),
            int(order_counts[nearest_hub == n].sum()),
        )
        for n, hub in enumerate(hubs)
    ]


@pytest.mark.parametrize("dataset", ["sample", "skewed"])
def test_hub_placement_matches_reference(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    assert_same_rows(
        analytics.delivery_hub_placement(spark, folder), expected_hubs(folder)
    )


def test_zip_codes_with_identical_coordinates_and_no_sellers(spark, tmp_path):
    zip_codes = ("1", "2")
    folder = write_inputs(
        tmp_path,
        {
            schemas.ORDERS: [{"order_id": z, "customer_id": z} for z in zip_codes],
            schemas.CUSTOMERS: [
                {"customer_id": z, "customer_zip_code_prefix": z} for z in zip_codes
            ],
            schemas.GEOLOCATION: [
                dict(zip(schemas.GEOLOCATION.columns, [z, "-5", "1e-9"]))
                for z in zip_codes
            ],
        },
    )
    hubs = analytics.delivery_hub_placement(spark, folder)
    assert_same_rows(hubs, [(1, -5.0, 1e-9, 2, 2), (2, -5.0, 1e-9, 0, 0)])
    assert_same_rows(
        analytics.seller_coverage(spark, folder), [(1, 1, 0, None), (2, 1, 0, None)]
    )
