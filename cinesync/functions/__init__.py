"""Column expressions: timestamp parsing, epoch conversion, credit shaping and text analysis."""
