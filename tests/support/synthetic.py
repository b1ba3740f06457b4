"""Synthetic datasets that are large and clean enough to train a model on."""

import numpy as np

from pixelvet.sources.tables import table_path
from tests.support import pictures
from tests.support.awkward import START, write_table

CORNERS = ["bottom", "left", "top"]


def write_patch_dataset(data_dir, relabel_test=False):
    """Write noisy images labeled by bright patch position, plus one corrupted file, and return the table path."""
    rng = np.random.default_rng(0)
    rows = [(-1, "train/top/broken.png", b"junk", START)]
    for file_id in range(450):
        split = ("train", "train", "train", "val", "test")[file_id % 5]
        label = file_id % 3
        image = rng.integers(0, 120, (12, 12, 3), np.uint8)
        image[(np.s_[8:, 3:9], np.s_[3:9, :4], np.s_[:4, 3:9])[label]] += 100
        class_name = CORNERS[(label + (relabel_test and split == "test")) % 3]
        rows.append(
            (
                file_id,
                f"{split}/{class_name}/{file_id}.bmp",
                pictures.encode_bmp(image),
                START,
            )
        )
    write_table(data_dir, "split_files", rows)
    return table_path(data_dir, "split_files")
