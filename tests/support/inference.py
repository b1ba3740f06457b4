"""Reference inference that scores one image at a time with the released linear models."""

import json

import numpy as np

from tests.support import pictures, plain
from tests.support.compare import distinct_by, read_table_rows


def probabilities(model, content):
    tensor = pictures.tensor(
        pictures.resize(pictures.decode(content), model["img_size"])
    )
    return plain.softmax(np.array(model["weights"]) @ tensor + model["bias"])


def _class_names(model, default_names):
    try:
        configured_names = json.loads(model["config_json"])["data"]["classes"]
    except (TypeError, ValueError, KeyError):
        configured_names = None
    return model["classes"] or configured_names or default_names


def scored_deliveries(data_dir):
    """Deduplicate deliveries by ID and yield each scorable one with its prediction."""
    default_names = [
        name
        for _, name in sorted(
            tuple(row.values()) for row in read_table_rows(data_dir, "class_labels")
        )
    ]
    models = {
        row["checkpoint_id"]: row for row in read_table_rows(data_dir, "checkpoints")
    }
    for delivery in distinct_by(
        read_table_rows(data_dir, "inbox_files"), "delivery_id"
    ):
        model = models.get(delivery["checkpoint_id"])
        if (
            not model
            or not plain.is_image(delivery)
            or pictures.decode(delivery["content"]) is None
        ):
            continue
        class_names, probs = _class_names(model, default_names), probabilities(
            model, delivery["content"]
        )
        if len(class_names) == len(probs):
            top_predictions = [
                {
                    "rank": rank,
                    "class_index": index,
                    "class_name": class_names[index],
                    "probability": probs[index],
                }
                for rank, index in enumerate(
                    np.argsort(-probs, stable=True)[:3].tolist(), start=1
                )
            ]
            best_prediction = dict(
                zip(
                    ("predicted_index", "predicted_class", "confidence"),
                    list(top_predictions[0].values())[1:],
                )
            )
            details = {
                "file_name": plain.get_file_name(delivery),
                "top_predictions": top_predictions,
                "probabilities": probs,
            }
            yield delivery | best_prediction | details
