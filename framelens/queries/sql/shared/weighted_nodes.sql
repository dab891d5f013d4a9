SELECT tree.*, tree.n_pos / root.n_pos AS a, tree.n_neg / root.n_neg AS b,
       100e0 * (tree.n_pos + tree.n_neg) / (root.n_pos + root.n_neg) AS row_pct
FROM saved_trees AS tree JOIN saved_trees AS root ON root.model = tree.model AND root.node = 1
