"""Convert an MLlib classifier's trees to `leaf_masks` for scoring without tree traversal."""

import re
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel

from flightlag.models import leaf_masks

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")
_LEAF_PATTERN = re.compile(r"Predict: (\S+)")

# Pickle the lookup module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(leaf_masks)


def to_leaf_masks(classifier: GBTClassificationModel) -> leaf_masks.LeafMasks | None:
    """Build lookup tables, or return None if the trees are too large or have categorical splits.

    Trees are parsed from `toDebugString`, which prints thresholds and scores at full precision.
    """
    debug_lines = map(str.strip, classifier.toDebugString.splitlines())
    node_lines = (line for line in debug_lines if line.startswith(("If ", "Predict: ")))
    try:
        trees = [
            {"weight": weight, "nodes": _parse_nodes(node_lines, [])}
            for weight in classifier.treeWeights
        ]
        return leaf_masks.LeafMasks(trees, classifier.numFeatures)
    except ValueError:
        return None


def _parse_nodes(lines: Iterator[str], nodes: list[dict]) -> list[dict]:
    """Parse the next subtree from `lines`, append it to `nodes` in preorder and return `nodes`."""
    line = next(lines, "")
    if leaf_match := _LEAF_PATTERN.fullmatch(line):
        nodes.append({"slot": leaf_masks.LEAF_SLOT, "score": float(leaf_match[1])})
    elif split_match := _SPLIT_PATTERN.fullmatch(line):
        node = {
            "slot": int(split_match[1]),
            "threshold": float(split_match[2]),
            "score": 0.0,
        }
        nodes.append(node)
        for child_key in ("left_pos", "right_pos"):
            node[child_key] = len(nodes)
            _parse_nodes(lines, nodes)
    else:
        raise ValueError(f"Neither a leaf nor a split at a threshold: {line}")
    return nodes
