"""Jobs that turn raw text into training data: filtering, de-duplication, extraction, formatting and mixing."""
