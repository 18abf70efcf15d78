"""Sources: table folders, the source manifest, HTTP fetch and the workbook scan."""
