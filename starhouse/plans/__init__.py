"""The rental warehouse: silver models, history, dimensions, facts, reports and checks."""
