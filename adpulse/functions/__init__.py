"""Column-expression builders: metric arithmetic, validation rules, labels and ids."""
