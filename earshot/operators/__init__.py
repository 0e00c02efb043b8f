"""DataFrame transformations that turn raw records into plays, genres and dimensions."""
