"""Load plans: dimension builders, sales staging, the run-based warehouse and the end-to-end loads."""
