"""A small test project with many data quality issues and key skew (often a third of the rows on one key).

All data is synthetic, including the corrupted files, configs and log lines.
"""

import json
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from pixelvet.runtime import parse_arrow_schema
from pixelvet.sources.tables import SCHEMAS, table_path
from tests.support import pictures

CLASSES = ["Apex", "Apex veil", "Apex-veil", "Ring.mark", "b`ack", "dense ", "Éclat"]
START = datetime(2025, 1, 10, 23, 59, 59, 999_999)

_FILE_NAMES = [
    "scan.png",
    "scan.png",
    "scan_1.png",
    "scan_2.png",
    "scan_1_1.png",
    "Scan.PNG",
    'a, "b"+%20.jpg',
    "画像.bmp",
]
_BAD_VECTORS = [None, [], [math.nan], [math.inf], [-math.inf], [None]]
_SHEETS = [
    None,
    "",
    "model,accuracy\n",
    'notes,macro_f1,f1_macro,model\r\n"a, ""b""\r\nc",0.5,0.9, Net \r\n\r\n"",n/a\r\nx,1e-2,3,y,surplus',
    "\nmodel,input_size,loss,recall_macro,Accuracy\nm,16.5,inf,nan,1\nm,16,1d,.5,1\nm,16,1d,.5,1\n,\n",
]
_CONFIGS = [
    (
        "plain.yaml",
        "scheduler: Plateau\nscheduler_patience: 1\nscheduler_factor: 0.1\nearly_stopping_patience: 3\n",
    ),
    (
        "nested.YML",
        "training: {scheduler: plateau, scheduler_patience: '0', monitor_metric: loss, epochs: 2}\n",
    ),
    (
        "negative.json",
        '{"scheduler": "plateau", "scheduler_patience": -1, "scheduler_factor": -2, "seed": -5}',
    ),
    (
        "growing.json",
        '{"scheduler": "plateau", "scheduler_factor": 2, "early_stopping_patience": null}',
    ),
    (
        "impatient.yaml",
        "early_stopping_patience: 0\nmodel: {name: ' CNN-Transformer '}\nimage_size: 12\n",
    ),
    (
        "metric.yaml",
        "monitor_metric: F1_macro\nscheduler: reduce_on_plateau\nexperiment_name: Étude 1\n",
    ),
    ("empty.yaml", ""),
    ("comment.yaml", "# epochs: 3\n"),
    ("section.yaml", "model: resnet18\ntraining: [1]\n'training.epochs': 4\n"),
    ("quick.yaml", "epochs: 2\nimg_size: 8\nlearning_rate: 1e-3\nscheduler: false\n"),
    ("null.yaml", "seed: null\nexperiment: {seed: 7}\nepochs: 0\n"),
    (
        "types.json",
        '{"epochs": true, "batch_size": 2.5, "dropout": "x", "use_amp": "true", "img_size": 1e99}',
    ),
    ("model.json", '{"model_name": "ResNet 50"}'),
    ("optimizer.json", '{"optimizer": null}'),
    ("scheduler.json", '{"scheduler": "step"}'),
    ("empty.json", ""),
    ("list.json", "[]"),
    ("cut.yaml", "tags: [one, two\n"),
    ("date.yaml", "when: 2025-13-45\n"),
    ("missing.yaml", None),
    ("other.toml", "epochs = 3"),
    (".json", "{}"),
]
_INVALID_LOG_LINES = [
    None,
    "",
    "worker lost",
    '{"epoch": 1, "val_loss": 0.',
    '{"epoch": 1} and more',
    '{"epoch": 1}{"epoch": 2}',
    '[{"epoch": 1}]',
    '{"epoch": 2},{"end": true}] junk',
    "{'epoch': 1}",
    '{"epoch": 1.0}',
    '{"epoch": "1"}',
    '{"epoch": true}',
    '{"inner": {"epoch": 1}}',
]


def write_table(data_dir, name, rows):
    schema = parse_arrow_schema(SCHEMAS[name])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, table_path(data_dir, name))


class _ProjectBuilder:
    def __init__(self):
        self.random = random.Random(7)
        self.numbers = np.random.default_rng(7)
        self.blank = pictures.png(np.zeros((5, 5, 1), np.uint8), filters=[0])
        self.made = [self.blank]

    def picture(self):
        shape = self.random.choice([1, 2, 9, 17, 23]), self.random.choice(
            [1, 3, 8, 16, 50]
        )
        pixels = self.numbers.integers(
            0, 256, (*shape, self.random.choice([1, 1, 3, 3, 4])), np.uint8
        )
        if pixels.shape[2] == 3 and self.random.random() < 0.5:
            return pictures.encode_bmp(pixels, top_down=self.random.random() < 0.5)
        if pixels.shape[2] == 1 and self.random.random() < 0.5:
            return pictures.png(
                pixels % 5, palette=self.numbers.integers(0, 256, (5, 3), np.uint8)
            )
        return pictures.png(pixels)

    def content(self):
        random_value = self.random.random()
        if random_value < 0.33:
            return self.blank
        if random_value < 0.45:
            return self.random.choice(self.made)
        image_bytes = self.picture()
        if random_value < 0.55:
            return self.random.choice(
                [
                    b"",
                    b"junk",
                    image_bytes[:-3],
                    self.blank[:45] + b"\xff" + self.blank[46:],
                ]
            )
        self.made.append(image_bytes)
        return image_bytes

    def in_folders(self, folders, count):
        sampled_folders = [
            *folders,
            *self.random.choices(
                folders, [len(folders) / 2] + [1] * (len(folders) - 1), k=count
            ),
        ]
        return [
            f"{folder}/u{self.random.choice('/ .-')}{n}/{self.random.choice(_FILE_NAMES)}"
            for n, folder in enumerate(sampled_folders)
        ]

    def vector(self, length, peak_index=None):
        values = (self.numbers.integers(-512, 512, length) / 256).tolist()
        if peak_index is not None and 0 <= peak_index < length:
            values[peak_index] += 3
        if self.random.random() < 0.08:
            bad_vector = self.random.choice(_BAD_VECTORS)
            return bad_vector and values[1:] + bad_vector
        return values

    def label(self):
        return self.random.choices(
            [*range(7), None, -1, 9, 2**31 - 1], [30, *[10] * 6, 1, 1, 1, 1]
        )[0]

    def moment(self):
        return START + timedelta(
            days=self.random.randrange(12), microseconds=self.random.randrange(2)
        )

    def with_repeats(self, rows):
        rows = [*rows, *self.random.choices(rows, k=len(rows) // 10)]
        return self.random.sample(rows, len(rows))

    def raw_files(self):
        folders = [
            *CLASSES,
            "apex",
            ".hidden",
            "Train/Apex",
            "old/VALIDATION/Ring",
            "test/Apex",
            "val",
            "testing",
        ]
        edge_case_paths = [
            "root.png",
            "Apex/.png",
            "Apex/..png",
            "Apex/scan.",
            "Apex/a.tar.GZ",
            "Notes/README",
            "x.d/train",
        ]
        return [
            (path, self.content(), START)
            for path in self.in_folders(folders, 200) + edge_case_paths
        ]

    def split_files(self):
        folders = [
            f"{split}/{name}" for split in ("train", "val", "test") for name in CLASSES
        ]
        edge_case_paths = [
            "train/loose.png",
            "Train/Apex/a.png",
            "train_old/Apex/a.png",
            "val/Apex/notes.txt",
        ]
        return [
            (n, path, self.content(), START)
            for n, path in enumerate(self.in_folders(folders, 130) + edge_case_paths)
        ]

    def inbox_files(self):
        def make_delivery(delivery_id):
            path = f"desk/{self.random.choice([*_FILE_NAMES, 'notes.txt', f'{delivery_id}.png', f'{delivery_id}.png'])}"
            content = None if self.random.random() < 0.05 else self.content()
            return (
                delivery_id,
                self.random.choice([1, 1, 1, 2, 3, 4, 5, 99, None]),
                path,
                content,
                self.moment(),
            )

        return self.with_repeats(
            [make_delivery(delivery_id) for delivery_id in range(120)]
        )

    def class_labels(self):
        return list(enumerate(CLASSES))[::-1]

    def checkpoints(self):
        def make_checkpoint(checkpoint_id, img_size, num_outputs, classes, config_json):
            weights = self.numbers.normal(
                0, 0.2, (num_outputs, 3 * img_size * img_size)
            )
            return (
                checkpoint_id,
                img_size,
                classes,
                config_json,
                None,
                weights.tolist(),
                self.numbers.normal(size=num_outputs).tolist(),
            )

        return [
            make_checkpoint(1, 4, 7, None, '{"data": {"classes": ["cut short"]'),
            make_checkpoint(2, 1, 2, [], '{"data": {"classes": ["Yes/No", null]}}'),
            make_checkpoint(3, 6, 7, ["too", "few"], None),
            make_checkpoint(4, 4, 1, ["only"], '{"data": "shared"}'),
            make_checkpoint(5, 3, 7, [], '{"data": {"classes": []}}'),
        ]

    def image_features(self):
        labels = [self.label() for _ in range(400)]
        splits = self.random.choices(
            ["train", "val", "test", "Train", None], [12, 4, 4, 1, 1], k=len(labels)
        )
        return self.with_repeats(
            [
                (n, splits[n], label, self.vector(32, label))
                for n, label in enumerate(labels)
            ]
        )

    def run_configs(self):
        return [
            (run_id, name, text, START) for run_id, (name, text) in enumerate(_CONFIGS)
        ]

    def epoch_log(self):
        rows = []
        for run_id, num_lines in enumerate([150, 40, 30, 30, 20, 20, 25, 1, *[6] * 16]):
            epoch = 0
            score = self.random.choice([-1.5, -0.2, 0.3, 0.3])
            for line_index in range(num_lines):
                epoch = (
                    self.random.choice([1, epoch])
                    if self.random.random() < 0.03
                    else epoch + 1
                )
                score += self.random.choice(
                    [0, 0.00002, 0.00002, -0.00001, -0.01, 0.01 * (line_index < 100)]
                )
                record = {
                    "epoch": epoch,
                    "epoch_time_seconds": self.random.choice([1.25, 3, None]),
                }
                for metric in ("val_f1_macro", "val_loss", "train_f1_macro"):
                    values = [score, math.nan, -math.inf, "0.9", [1], True]
                    record[metric] = self.random.choices(values, [40, *[1] * 5])[0]
                text = (
                    self.random.choice(_INVALID_LOG_LINES)
                    if self.random.random() < 0.12
                    else json.dumps(record)
                )
                rows.append((run_id, 3 * line_index - 20, text, self.moment()))
        return self.with_repeats(rows)

    def model_outputs(self):
        rows = []
        passes = [
            (0, 1, "test", 500),
            (0, 1, "val", 60),
            (7, 1, "test", 1),
            (8, 2, "train", 30),
            (99, 1, "val", 9),
        ]
        passes += [
            (run_id, epoch, split, 45)
            for run_id in (1, 2, 15, 50)
            for epoch in (1, 40)
            for split in ("val", "test")
        ]
        for run_id, epoch, split, num_samples in [
            *passes,
            (1, 1, "train", 80),
            (1, 2, "train", 20),
        ]:
            for index in self.random.sample(range(num_samples * 5 // 4), num_samples):
                label = self.label()
                logits = self.vector(7, label)
                if run_id in (2, 50):
                    logits = [0.5] * 7
                elif self.random.random() < 0.15:
                    logits = self.random.choices(
                        [1000.0, 999.0, 0.0, -0.0, -1000.0], k=7
                    )
                file_id = self.random.choice(
                    [
                        3,
                        None,
                        10_000,
                        self.random.randrange(155),
                        self.random.randrange(155),
                    ]
                )
                rows.append(
                    (run_id, epoch, split, index, file_id, label, logits, self.moment())
                )
        return self.with_repeats([*rows, (9, 1, "val", 0, None, 9, [0.0] * 7, START)])

    def layer_captures(self):
        def make_capture(capture_id):
            img_size = self.random.choice([1, 5, 8])
            shape = self.random.choices([1, 2, 3, 9], k=3)
            num_elements = math.prod(shape)
            layer = self.random.choices(
                [("block", *shape), ("flat", 0, 2, 2), (None, None, 1, 1), None],
                [20, 1, 1, 1],
            )
            activations = (
                [0.7] * num_elements
                if capture_id % 9 == 0
                else self.vector(num_elements)
            )
            logits = self.random.choice(
                [self.vector(7), self.vector(3), self.vector(9), [1.0, 2.0, 2.0, 1.0]]
            )
            file_id = self.random.choice(
                [
                    0,
                    None,
                    10_000,
                    self.random.randrange(155),
                    self.random.randrange(155),
                ]
            )
            target = self.random.choice([None, None, None, 0, 2, 8, -1])
            gradients = self.vector(num_elements), self.vector(3 * img_size * img_size)
            return (
                capture_id,
                1,
                file_id,
                img_size,
                target,
                logits,
                layer[0],
                activations,
                *gradients,
            )

        return [make_capture(capture_id) for capture_id in range(90)]

    def stored_predictions(self):
        def generate_predictions(
            evaluation_id, num_samples, num_classes, corrupt_first=lambda probs: probs
        ):
            for index in range(num_samples):
                sampled_labels = self.random.choices(range(num_classes), k=8)
                probs = [
                    sampled_labels.count(label) / 8 for label in range(num_classes)
                ]
                yield evaluation_id, index, index % num_classes, self.random.randrange(
                    num_classes
                ), (probs if index else corrupt_first(probs))

        invalid_probs = [
            None,
            [0.5, 0.5],
            [0.5, 0.5, 0.5],
            [math.nan, 0.5, 0.5],
            [None, 0.5, 0.5],
        ]
        rows = [
            *generate_predictions(1, 90, 4),
            *generate_predictions(2, 9, 3),
            *generate_predictions(3, 6, 2),
            *generate_predictions(4, 2, 3),
        ]
        for evaluation_id, bad_vector in enumerate(invalid_probs, 5):
            rows += generate_predictions(evaluation_id, 6, 3, lambda _: bad_vector)
        rows += [
            (1, 500, None, 0, None),
            (1, 501, 0, None, [2.0]),
            (20, 0, 0, 8, None),
            (21, 0, None, None, None),
        ]
        return self.with_repeats(rows)

    def result_sheets(self):
        return [(sheet_id, None, text, START) for sheet_id, text in enumerate(_SHEETS)]


def build_project(data_dir):
    builder = _ProjectBuilder()
    for name in SCHEMAS:
        write_table(data_dir, name, getattr(builder, name)())
