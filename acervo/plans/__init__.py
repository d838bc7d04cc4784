"""End-to-end jobs. Each takes its table locations and is safe to rerun after an interruption."""
