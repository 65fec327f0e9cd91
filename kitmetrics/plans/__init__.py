"""Report plans: lazy DataFrame -> DataFrame functions, one module per business area."""
