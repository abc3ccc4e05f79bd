"""Build minimal ONNX models by encoding the required protobuf fields directly."""

_FLOAT, _INT, _INTS = 1, 2, 7


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_field(field_number, value):
    if isinstance(value, int):
        return _encode_varint(field_number * 8) + _encode_varint(value)
    payload = (
        value.encode()
        if isinstance(value, str)
        else b"".join(_encode_field(*subfield) for subfield in value)
    )
    return _encode_varint(field_number * 8 + 2) + _encode_varint(len(payload)) + payload


def _tensor_value_info(name, shape=None):
    dimensions = (
        [(2, [(1, [(2 if isinstance(size, str) else 1, size)]) for size in shape])]
        if shape
        else []
    )
    return [(1, name), (2, [(1, [(1, _FLOAT), *dimensions])])]


def build_relu_model(batch_dim, channels_first, pooled):
    """Return a serialised model that applies ReLU and, if `pooled`, global average pooling.

    `batch_dim` is either a fixed batch size or a symbolic dimension name.
    """
    shape, axes = (
        ((batch_dim, 3, 224, 224), (2, 3))
        if channels_first
        else ((batch_dim, 224, 224, 3), (1, 2))
    )
    axes_attr = [(1, "axes"), *((8, axis) for axis in axes), (20, _INTS)]
    keepdims_attr = [(1, "keepdims"), (3, 0), (20, _INT)]
    output_op = (
        [(4, "ReduceMean"), (5, axes_attr), (5, keepdims_attr)]
        if pooled
        else [(4, "Identity")]
    )
    graph = [
        (1, [(1, "pictures"), (2, "bright"), (4, "Relu")]),
        (1, [(1, "bright"), (2, "features"), *output_op]),
        (2, "rectifier"),
        (11, _tensor_value_info("pictures", shape)),
        (12, _tensor_value_info("features")),
    ]
    return _encode_field(1, 8) + _encode_field(7, graph) + _encode_field(8, [(2, 13)])
