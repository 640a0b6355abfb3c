"""DataFrame transformations that turn raw snapshots and quotes into model features."""
