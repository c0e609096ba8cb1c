"""Reading the raw tab-separated device files as they come from the field."""

import os

from roadwatch.sources.devices import device_dimension, read_device_text


def test_raw_device_files(spark, scratch_dir):
    loc = os.path.join(scratch_dir, "xy.txt")
    names = os.path.join(scratch_dir, "names.txt")
    with open(loc, "w", encoding="utf-8", newline="") as f:
        f.write("A\t116.1\t39.1\r\nB\t116.2\t39.2\textra\r\nA\t116.3\t39.3\r\nC\t116.4\t39.40\n")
    with open(names, "w", encoding="utf-8", newline="") as f:
        # Made-up camera names.
        f.write("A\t北门\nB\t市场 \nA\t北门新\n")
    dim = {r.device_id: r for r in device_dimension(read_device_text(spark, loc), read_device_text(spark, names)).collect()}
    assert (dim["A"].x, dim["A"].y, dim["A"].device_name) == (116.3, 39.3, "北门新")
    assert (dim["B"].x, dim["B"].device_name) == (116.2, "市场 ")
    assert (dim["C"].y, dim["C"].device_name) == (39.4, None)
