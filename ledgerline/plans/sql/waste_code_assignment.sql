-- Reference for waste code assignment over the current register.
WITH v AS (SELECT *, coalesce(UpdatedAt, CreatedAt) AS eff FROM waste_records),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY eff, Codigo NULLS FIRST, FechaRegistro NULLS FIRST, CiudadID NULLS FIRST, EstablecimientoID NULLS FIRST, ProcesoGeneradorID NULLS FIRST, ResiduoID NULLS FIRST, PresentacionID NULLS FIRST, GestorID NULLS FIRST, MecanismoID NULLS FIRST, CreatedAt NULLS FIRST) AS rn FROM v) WHERE rn = 1),
ok AS (
  SELECT v.* FROM v JOIN f ON f.ID = v.ID
  WHERE v.Codigo IS NOT DISTINCT FROM f.Codigo AND v.FechaRegistro IS NOT DISTINCT FROM f.FechaRegistro
    AND v.CiudadID IS NOT DISTINCT FROM f.CiudadID AND v.EstablecimientoID IS NOT DISTINCT FROM f.EstablecimientoID
    AND v.ProcesoGeneradorID IS NOT DISTINCT FROM f.ProcesoGeneradorID AND v.ResiduoID IS NOT DISTINCT FROM f.ResiduoID
    AND v.PresentacionID IS NOT DISTINCT FROM f.PresentacionID AND v.GestorID IS NOT DISTINCT FROM f.GestorID
    AND v.MecanismoID IS NOT DISTINCT FROM f.MecanismoID AND v.CreatedAt IS NOT DISTINCT FROM f.CreatedAt
), reg AS (
  SELECT ID, Codigo, FechaRegistro, CiudadID, EstablecimientoID, ProcesoGeneradorID, ResiduoID, PresentacionID, GestorID,
         MecanismoID, Descripcion, Cantidad, Certificado, CreatedAt, UpdatedAt
  FROM (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY eff DESC, Codigo DESC NULLS LAST, FechaRegistro DESC NULLS LAST, CiudadID DESC NULLS LAST, EstablecimientoID DESC NULLS LAST, ProcesoGeneradorID DESC NULLS LAST, ResiduoID DESC NULLS LAST, PresentacionID DESC NULLS LAST, GestorID DESC NULLS LAST, MecanismoID DESC NULLS LAST, Descripcion DESC NULLS LAST, Cantidad DESC NULLS LAST, Certificado DESC NULLS LAST, CreatedAt DESC NULLS LAST, UpdatedAt DESC NULLS LAST) AS rk FROM ok) WHERE rk = 1
)
SELECT ID, 'GR-' || CASE WHEN length(CAST(ID AS VARCHAR)) >= 8 THEN CAST(ID AS VARCHAR) ELSE lpad(CAST(ID AS VARCHAR), 8, '0') END AS Codigo
FROM reg WHERE Codigo IS NULL OR trim(Codigo) = ''
