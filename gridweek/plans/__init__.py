"""End-to-end jobs that turn raw input folders into stored tables, models and published forecasts."""
