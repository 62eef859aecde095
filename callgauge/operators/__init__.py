"""DataFrame-to-DataFrame report operators over cleaned calls."""
