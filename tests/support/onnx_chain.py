"""Builds minimal ONNX models for tests."""

import numpy as np

# ONNX TensorProto.DataType codes by NumPy dtype.
_ONNX_TENSOR_TYPES = {np.dtype(np.float32): 1, np.dtype(np.int64): 7}


def build_sequential_onnx_model(
    input_name: str, input_dtype: type, steps: list[tuple], output_name: str
) -> bytes:
    """Serialize a model that applies `steps` in order, each an operator name with an optional constant."""
    graph, node_input = b"", input_name
    for index, (operator, *constants) in enumerate(steps):
        inputs = [node_input]
        node_output = output_name if index == len(steps) - 1 else f"value{index}"
        for constant in constants:
            inputs.insert(0 if operator == "Gather" else 1, f"constant{index}")
            tensor = (
                _encode_field(1, *constant.shape)
                + _encode_field(2, _ONNX_TENSOR_TYPES[constant.dtype])
                + _encode_field(8, f"constant{index}")
            )
            graph += _encode_field(5, tensor + _encode_field(9, constant.tobytes()))
        graph += _encode_field(
            1,
            _encode_field(1, *inputs)
            + _encode_field(2, node_output)
            + _encode_field(4, operator),
        )
        node_input = node_output
    graph += (
        _encode_field(2, "chain")
        + _encode_field(11, _encode_value_info(input_name, input_dtype))
        + _encode_field(12, _encode_value_info(output_name, np.float32))
    )
    return (
        _encode_field(1, 8)
        + _encode_field(8, _encode_field(2, 17))
        + _encode_field(7, graph)
    )


def _encode_value_info(name: str, dtype: type) -> bytes:
    return _encode_field(1, name) + _encode_field(
        2, _encode_field(1, _encode_field(1, _ONNX_TENSOR_TYPES[np.dtype(dtype)]))
    )


def _encode_field(field_number: int, *values: int | str | bytes) -> bytes:
    """Encode a singular or repeated field in protobuf wire format."""
    encoded = b""
    for value in values:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )
