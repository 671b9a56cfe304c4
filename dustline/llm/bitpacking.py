"""A bit-packed file format for token ids, using only as many bits as the vocabulary requires.

All numbers are little-endian. The file layout is:

    blocks          ``block_ids`` ids each (the last may have fewer), ``width`` bits per id, least
                    significant bit first, zero-padded to a multiple of eight ids
    block offsets   int64 byte offset of each block, plus the end offset
    starts          int64 token offset of each document within this file, plus the end offset
    document ids    int64 per document
    null mask       one byte per document: 1 if its id is null
    footer          magic bytes ``DLBITS01``, then width, block_ids, block count and document count
                    as int64
"""

import struct

import numpy as np
import pyarrow as pa

from dustline.llm.batches import lengths_to_offsets
from dustline.llm.encoding import TOKEN_ID_DTYPE

_MAGIC = b"DLBITS01"
_FOOTER = struct.Struct("<8s4q")
_INDEX_DTYPE = np.dtype("<i8")


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Pack ``ids`` into ``width`` bits each, for a width from 1 to 32."""
    if len(ids) and int(ids.max()) >> width:
        raise ValueError(f"the id {ids.max()} does not fit into {width} bits")
    id_groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    id_groups.ravel()[: len(ids)] = ids
    rows = _allocate_padded_rows(len(id_groups), width)
    for position in range(8):
        words, shift = _uint64_view(rows, position * width)
        words |= id_groups[:, position] << shift
    return rows[:-1, :width].tobytes()


def unpack_bits(data: bytes, width: int) -> np.ndarray:
    """Unpack the ids written by ``pack_bits``, including any zero padding."""
    rows = _allocate_padded_rows(len(data) // width, width)
    rows[:-1, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    id_groups = np.empty((len(rows) - 1, 8), TOKEN_ID_DTYPE)
    for position in range(8):
        words, shift = _uint64_view(rows, position * width)
        id_groups[:, position] = words >> shift & (1 << width) - 1
    return id_groups.ravel()


def _allocate_padded_rows(row_count: int, width: int) -> np.ndarray:
    """Allocate rows of ``width`` bytes (eight ids each), padded so 64-bit views stay in bounds."""
    return np.zeros((row_count + 1, width + 8), np.uint8)


def _uint64_view(rows: np.ndarray, bit_offset: int) -> tuple[np.ndarray, int]:
    """Return a view of each row's 64-bit word holding the id at ``bit_offset``, and its shift."""
    return (
        np.ndarray(len(rows) - 1, "<u8", rows, bit_offset // 8, rows.strides[:1]),
        bit_offset % 8,
    )


class PackedWriter:
    """Writes documents to a stream, buffering only the index and one partial block."""

    def __init__(self, stream: pa.NativeFile, width: int, block_ids: int):
        self._stream = stream
        self._width = width
        self._block_ids = block_ids
        self._unwritten = np.zeros(0, TOKEN_ID_DTYPE)
        self._block_offsets = [0]
        self._doc_ids = [pa.array([], pa.int64())]
        self._lengths = [np.zeros(0, np.int64)]

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append documents whose token ``ids`` are delimited by consecutive ``offsets``."""
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(np.diff(offsets))
        ids = np.concatenate([self._unwritten, ids])
        flush_count = len(ids) - len(ids) % self._block_ids
        self._write_blocks(ids[:flush_count])
        self._unwritten = ids[flush_count:]

    def finish(self) -> tuple[int, int]:
        """Write the last block, index and footer; return the document and token counts."""
        self._write_blocks(self._unwritten)
        doc_ids = pa.concat_arrays(self._doc_ids)
        starts = lengths_to_offsets(np.concatenate(self._lengths))
        for section in (self._block_offsets, starts, doc_ids.fill_null(0)):
            self._stream.write(np.asarray(section, _INDEX_DTYPE).tobytes())
        self._stream.write(np.asarray(doc_ids.is_null(), np.uint8).tobytes())
        block_count = len(self._block_offsets) - 1
        self._stream.write(
            _FOOTER.pack(
                _MAGIC, self._width, self._block_ids, block_count, len(doc_ids)
            )
        )
        return len(doc_ids), int(starts[-1])

    def _write_blocks(self, ids: np.ndarray) -> None:
        for start in range(0, len(ids), self._block_ids):
            block = pack_bits(ids[start : start + self._block_ids], self._width)
            self._stream.write(block)
            self._block_offsets.append(self._block_offsets[-1] + len(block))


class PackedReader:
    """Random-access reader for one packed file. ``doc_ids`` and ``starts`` index its documents."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        if footer_offset < 0 or not (
            footer := file.read_at(_FOOTER.size, footer_offset)
        ).startswith(_MAGIC):
            raise ValueError("this is not a complete file of packed token ids")
        _, self.width, self._block_ids, block_count, doc_count = _FOOTER.unpack(footer)
        entry_count = block_count + 2 * doc_count + 2
        index_size = entry_count * _INDEX_DTYPE.itemsize + doc_count
        index = file.read_at(index_size, footer_offset - index_size)
        entries = np.frombuffer(index, _INDEX_DTYPE, entry_count)
        self._block_offsets, self.starts, doc_ids = np.split(
            entries, [block_count + 1, entry_count - doc_count]
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index[entries.nbytes :], bool)
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(f"the file has no ids from {start} to {stop}")
        start_block = start // self._block_ids
        stop_block = -(-stop // self._block_ids)
        start_byte, stop_byte = self._block_offsets[[start_block, stop_block]].tolist()
        token_offset = start_block * self._block_ids
        ids = unpack_bits(
            self._file.read_at(stop_byte - start_byte, start_byte), self.width
        )
        return ids[start - token_offset : stop - token_offset]
