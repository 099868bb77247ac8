"""Fast estimates from sketches and samples, each with a documented error margin."""
