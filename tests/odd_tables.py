"""Small synthetic versions of the standard tables, covering edge cases and invalid rows."""

import math
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TEXT = pa.string()
TIME = pa.timestamp("us")
VECTOR_TYPE = pa.list_(DOUBLE)
START_TIME = datetime(2025, 3, 1)
FIXED_TABLES = ("small_matrices", "job_requests")


def write(output_dir, empty=False):
    """Write all tables as Parquet and return the directory. With ``empty``, only ``FIXED_TABLES`` have rows."""
    for name, table in _TableBuilder().tables().items():
        n_rows = 0 if empty and name not in FIXED_TABLES else len(table)
        pq.write_table(
            table[:n_rows], output_dir / f"{name}.parquet", row_group_size=100
        )
    return str(output_dir)


def make_invalid_vectors(width):
    non_finite_vectors = [
        [value] + [1.0] * (width - 1) for value in (None, math.nan, math.inf, -math.inf)
    ]
    return [None, [], [1.0] * (width - 1), [1.0] * (width + 1), *non_finite_vectors]


class _TableBuilder:
    def __init__(self):
        self.random = np.random.default_rng(7)
        self.means = self.random.normal(0, 1.2, (10, 32))
        self.classes = self.random.integers(0, 10, 240)
        self.ids = [
            -(2**63),
            -5,
            0,
            2**63 - 1,
            *range(5 * 10**9, 5 * 10**9 + 236 * 7, 7),
        ]

    def tables(self):
        point_lines, label_lines = self.lines()
        return {
            "points": self.points(),
            "point_truth": self.truth(),
            "run_labels": self.runs(),
            "point_feed": self.feed(),
            "pilot_points": self.pilot(),
            "shape_points": self.shapes(),
            "matrix_cells": self.cells(),
            "row_weights": self.weights(),
            "small_matrices": self.small_matrices(),
            "job_requests": self.requests(),
            "point_lines": point_lines,
            "label_lines": label_lines,
        }

    def table(self, rows, **column_types):
        shuffled = [rows[i] for i in self.random.permutation(len(rows))]
        return pa.table(
            dict(zip(column_types, map(list, zip(*shuffled)))),
            schema=pa.schema(column_types),
        )

    def vectors(self, classes):
        return (
            (self.means[classes] + self.random.normal(0, 0.4, (len(classes), 32)))
            .round(3)
            .tolist()
        )

    def pick(self, choices):
        return choices[self.random.integers(len(choices))]

    def points(self):
        vectors = self.vectors(self.classes)
        vectors[10:18] = make_invalid_vectors(32)
        vectors[20:40] = [vectors[20]] * 20
        vectors[40:43] = [[0.0] * 32, [0.0] * 32, [300.0] * 32]
        source_ids = [99, *(self.pick([1, 1, 1, 1, 2, 3, None]) for _ in self.ids[1:])]
        timestamps = [
            START_TIME + timedelta(minutes=self.pick([0, 0, 0, 1, 2, 90]))
            for _ in self.ids
        ]
        rows = list(zip(self.ids, source_ids, timestamps, vectors))
        return self.table(
            rows, point_id=LONG, source_id=LONG, created_at=TIME, vec=VECTOR_TYPE
        )

    def truth(self):
        rows = [
            (point_id, int(label) + 1, START_TIME)
            for point_id, label in zip(self.ids[:200], self.classes)
        ]
        for _ in range(70):
            point_id = self.pick([*self.ids[:40], 17, 18])
            rows.append(
                (
                    point_id,
                    self.pick([None, -(2**31), 1, 2, 3]),
                    START_TIME + timedelta(days=self.pick([-3, 0, 5])),
                )
            )
        rows.append((self.ids[230], 77, START_TIME))
        return self.table(
            rows + rows[:15], point_id=LONG, class_label=INT, labelled_at=TIME
        )

    def runs(self):
        rows = [
            ("baseline", point_id, int(label) - 3)
            for point_id, label in zip(self.ids, self.classes)
        ]
        rows += [
            ("Baseline", point_id, self.pick([None, 0, 1, 2]))
            for point_id in [*self.ids[:90], 17]
        ]
        rows += [("collapsed", point_id, 4) for point_id in self.ids[100:130]]
        rows += [
            ("singletons", point_id, i) for i, point_id in enumerate(self.ids[30:70])
        ]
        rows += [
            ("lonely", self.ids[3], 1),
            ("unlabelled", self.ids[220], 1),
            ("orphaned", 19, 1),
            ("void", 0, None),
        ]
        return self.table(
            rows + rows[::9], run_name=TEXT, point_id=LONG, cluster_label=INT
        )

    def feed(self):
        vectors = self.vectors(self.random.integers(0, 10, 160))
        vectors[:9] = [*make_invalid_vectors(32), [-999.0] * 32]
        rows = []
        for event_id, vector in enumerate(vectors):
            event_time = START_TIME + timedelta(hours=int(self.random.integers(0, 60)))
            arrived_at = event_time + timedelta(hours=self.pick([0, 0, 0, 30]))
            is_delete = event_id > 8 and event_id % 6 == 0
            point_id = self.pick(
                [self.ids[50], self.pick(self.ids), int(self.random.integers(100, 130))]
            )
            rows.append(
                (
                    event_id,
                    point_id,
                    is_delete,
                    event_time,
                    arrived_at,
                    None if is_delete else vector,
                )
            )
        column_types = {
            "is_delete": pa.bool_(),
            "event_time": TIME,
            "arrived_at": TIME,
            "vec": VECTOR_TYPE,
        }
        return self.table(
            rows + rows[::11] + rows[20:21] * 60,
            event_id=LONG,
            point_id=LONG,
            **column_types,
        )

    def pilot(self):
        classes = np.arange(130) % 10
        vectors = self.vectors(classes)
        vectors[:8] = make_invalid_vectors(32)
        vectors[20] = vectors[30] = vectors[10]
        rows = [
            (3 * i - 50, int(classes[i]) if i % 17 else None, vectors[i])
            for i in range(130)
        ]
        return self.table(rows, pilot_id=LONG, class_label=INT, vec=VECTOR_TYPE)

    def shapes(self):
        angles = np.linspace(0, 2 * np.pi, 40, endpoint=False)
        ring = np.column_stack([np.cos(angles), np.sin(angles)])
        shapes_by_set = {
            1: (2 * ring[::2], 14 * ring),
            2: (ring[:9] + 1e7, ring[:12] + 1e7 + 9),
            3: (ring[:8], ring[:8] + 500),
        }
        rows = [
            (set_id, label, point.tolist())
            for set_id, shape_pair in shapes_by_set.items()
            for label, shape in enumerate(shape_pair, start=1)
            for point in shape
        ]
        rows += [
            (4, 1, [0.0, 0.0]),
            (5, None, [0.0, 0.0]),
            (5, 2, [1.0, 1.0]),
            *[(6, 1, [0.1, 0.7])] * 3,
        ]
        rows += [(self.pick([1, 7]), 1, vector) for vector in make_invalid_vectors(2)]
        rows_with_ids = [(11 * i, *row) for i, row in enumerate(rows)]
        return self.table(
            rows_with_ids,
            shape_point_id=LONG,
            set_id=LONG,
            class_label=INT,
            vec=VECTOR_TYPE,
        )

    def cells(self):
        ids = [*self.ids[:60], 17, 18]
        values = [None, math.nan, math.inf, 0.0, -1.5, *np.linspace(0.1, 3, 25)]
        rows = [
            (
                self.pick(ids),
                self.pick([self.pick(ids[:6]), self.pick(ids[:22])]),
                self.pick(values),
            )
            for _ in range(500)
        ]
        return self.table(rows + rows[:40], row_id=LONG, col_id=LONG, cell_value=DOUBLE)

    def weights(self):
        rows = [
            (point_id, self.pick([None, math.nan, -math.inf, 0.0, -2.0, 0.5, 3.0]))
            for point_id in [*self.ids[:200], 17]
        ]
        return self.table(rows, point_id=LONG, weight=DOUBLE)

    def small_matrices(self):
        landmarks = self.vectors(np.arange(70) % 10)
        landmarks[5] = landmarks[69] = landmarks[0]
        centres = self.vectors(np.arange(10))
        centres[7], centres[9] = centres[2], [-5000.0] * 32
        matrices = {
            "landmarks": landmarks,
            "centres": centres,
            "factor": self.random.normal(size=(32, 8)).tolist(),
            "weights": [[0.0, -0.5, *self.random.uniform(0.1, 3, 30)]],
        }
        rows = [
            (name, row_no, row)
            for name, matrix in matrices.items()
            for row_no, row in enumerate(matrix)
        ]
        return self.table(rows, matrix_name=TEXT, row_no=LONG, vec=VECTOR_TYPE)

    def requests(self):
        arguments = [
            (0.05, 10, 20, 40, 30, None),
            (0.05, 10, 20, 40, 30, None),
            (0.02, 4, 1, 32, 16, 8),
            (0.05, 10, 20, -1, 8, 4),
            (math.nan, 10, 20, 40, None, None),
            (0.05, 10, 20, None, None, None),
            (0.05, 10, 20, 2 * 10**9, None, None),
            (0.05, 10, 20, 40, 60, 30),
        ]
        int_columns = dict.fromkeys(
            [
                "num_clusters",
                "num_iterations",
                "sample_size",
                "sample2_size",
                "inner_rank",
            ],
            INT,
        )
        rows = [(request_id, *row) for request_id, row in enumerate(arguments)]
        return self.table(rows, request_id=LONG, gamma=DOUBLE, **int_columns)

    def lines(self):
        points = [
            ",".join(f"{2.5 * x:.3f}" for x in vector[:11])
            for vector in self.vectors(self.classes)
        ]
        labels = [str(label + 1) for label in self.classes]
        # Inject unusual number formats and malformed lines.
        fields = ["1.", " .5\t", "+2E-1", "-0"]
        fields += [
            "",
            "NaN",
            "1e999",
            '"1"',
            "\u22121",
            "\u00a01",
            "1d",
            "0x1p1",
            "1 2",
            ".",
        ]
        points[5 : 5 + len(fields)] = [
            f"{field},1,2,3,4,5,6,7,8,9,10" for field in fields
        ]
        suffixed_lines = [
            line + suffix for line, suffix in zip(points[30:], (",,", ", ", ",1"))
        ]
        points[30:36] = ["", ",,,", *suffixed_lines, points[33].replace(",", ";")]
        points[-1] = ""
        labels[40:50] = [
            "",
            "+3",
            "007",
            "-1",
            " 4",
            "3.0",
            "2147483648",
            "-2147483648",
            "\u0663",
            "x",
        ]
        point_files = {"B.csv": 100, "a b+c%20.csv": 1, "a.csv": 139}
        return self.line_table(points, point_files), self.line_table(
            labels, {"10": 30, "9": 210}
        )

    def line_table(self, lines, lines_per_file):
        line_iter, rows = iter(lines), []
        for file_name, n_lines in lines_per_file.items():
            byte_offset = 0
            for _, line in zip(range(n_lines), line_iter):
                rows.append((file_name, byte_offset, line))
                byte_offset += len(line.encode()) + 1
        return self.table(rows, file_name=TEXT, byte_pos=LONG, line_text=TEXT)
