"""Column builders. Everything here stays a JVM-side expression inside whole-stage codegen."""
