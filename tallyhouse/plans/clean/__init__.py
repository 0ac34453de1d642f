"""Jobs and reports that turn raw text into typed, conformed rows."""
